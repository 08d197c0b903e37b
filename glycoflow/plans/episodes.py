"""Spells of high and low glucose, and all signals recorded around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycoflow.functions.time import MICROS_PER_SECOND, to_micros
from glycoflow.operators.events import HOUR_MICROS
from glycoflow.operators.intervals import bucketed_range_join
from glycoflow.plans.profiling import glucose_percentiles
from glycoflow.plans.study import Study
from glycoflow.session import materialize
from glycoflow.sources.cgm import marked_glucose

MAX_GAP_SECONDS = 15 * 60
MARGIN_SECONDS = 30 * 60
TOLERANCE = 1e-6  # mg/dL; smaller differences come from rounding


def latest_before(events: DataFrame, times: DataFrame, ts: str, time: str, out: str) -> DataFrame:
    """Add to each event of a subject the latest of its ``times`` at or before the event, as column ``out``."""
    marks = times.select("subject_id", F.col(time).alias("_at"), F.col(time).alias(out))
    both = events.withColumn("_at", F.col(ts)).unionByName(marks, allowMissingColumns=True)
    before = Window.partitionBy("subject_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(out, F.max(out).over(before)).where(F.col(ts).isNotNull()).drop("_at")


def glucose_episodes(study: Study, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """One row per spell of high or low glucose, with the last meal before it.

    A reading is high from the subject's 95th percentile on, low up to its 5th, or as the
    monitor says where it gives 'High' or 'Low' in place of a number; it can be both. Other readings
    without a number are left out. A spell ends where a reading is not of its kind, or
    comes more than ``max_gap_seconds`` after the one before.
    """
    limits = glucose_percentiles(study).select("subject_id", "p5", "p95")
    marked = marked_glucose(study.raw.cgm_export).where("glucose is not null or mark is not null")
    readings = marked.join(limits, "subject_id", "left").select(
        "subject_id",
        "ts",
        "glucose",
        F.coalesce((F.col("glucose") >= F.col("p95") - TOLERANCE) | (F.col("mark") == "high"), F.lit(False)).alias("high"),
        F.coalesce((F.col("glucose") <= F.col("p5") + TOLERANCE) | (F.col("mark") == "low"), F.lit(False)).alias("low"),
    )
    order = Window.partitionBy("subject_id").orderBy("ts")
    gap = (to_micros("ts") - F.lag(to_micros("ts")).over(order)) / MICROS_PER_SECOND
    joined = F.coalesce(gap <= max_gap_seconds, F.lit(False))
    kinds = []
    for kind in ("high", "low"):
        begins = F.col(kind) & ~(joined & F.coalesce(F.lag(kind).over(order), F.lit(False)))
        readings = readings.withColumn(f"_{kind}", begins)
        kinds.append(F.when(F.col(kind), F.struct(F.lit(kind).alias("kind"), F.sum(F.col(f"_{kind}").cast("int")).over(order).alias("run"))))
    runs = readings.withColumn("of", F.array_compact(F.array(*kinds))).select("subject_id", "ts", "glucose", F.explode("of").alias("of"))
    spells = runs.groupBy("subject_id", "of.kind", "of.run").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("readings"),
        F.when(F.col("kind") == "high", F.max("glucose")).otherwise(F.min("glucose")).alias("extreme_glucose"),
    )
    since = ((to_micros("start_ts") - to_micros("last_meal")) / MICROS_PER_SECOND).cast("long")
    found = latest_before(spells.drop("run"), study.meals, "start_ts", "time_begin", "last_meal")
    return found.select("subject_id", "kind", "start_ts", "end_ts", "readings", "extreme_glucose", "last_meal", since.alias("since_meal_s"))


def signals_around(
    study: Study, spells: DataFrame, margin_seconds: int = MARGIN_SECONDS, start_included: bool = False, end_included: bool = False
) -> DataFrame:
    """Every sample of every signal from ``margin_seconds`` before each spell to as long after it.

    ``spells`` has ``subject_id, start_ts, end_ts``. A sample near two spells has a row for each.
    Copies of accelerometer rows are dropped after the join, so the largest table isn't shuffled whole.
    """
    margin = margin_seconds * MICROS_PER_SECOND
    ranges = spells.select("subject_id", "start_ts", (to_micros("start_ts") - margin).alias("_lo"), (to_micros("end_ts") + margin).alias("_hi"))

    def cut(samples: DataFrame) -> DataFrame:
        timed = samples.withColumn("_t", to_micros("ts"))
        return bucketed_range_join(ranges, timed, ["subject_id"], "_lo", "_hi", "_t", HOUR_MICROS, start_included, end_included)

    columns = ["subject_id", "start_ts", "signal", "ts", "value"]
    signals = {"glucose": study.readings.withColumnRenamed("glucose", "value"), **{s: study.sensor(s) for s in ("hr", "eda", "temp")}}
    parts = [cut(samples).withColumn("signal", F.lit(name)).select(*columns) for name, samples in signals.items()]
    acc = cut(study.acc_scaled).dropDuplicates(["subject_id", "start_ts", "ts"])
    axes = F.explode(F.array(*(F.struct(F.lit(a).alias("signal"), F.col(a).alias("value")) for a in "xyz")))
    parts.append(acc.select("subject_id", "start_ts", "ts", axes.alias("axis")).select("subject_id", "start_ts", "axis.signal", "ts", "axis.value"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.where("value is not null")


def signals_around_lows(study: Study) -> DataFrame:
    """All signals around each spell of low glucose, which tell true lows from pressure on the sensor."""
    lows = glucose_episodes(study).where("kind = 'low'").select("subject_id", "start_ts", "end_ts")
    return signals_around(study, materialize(lows))


def glucose_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return glucose_episodes(Study(spark, data_dir))


def signals_around_lows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals_around_lows(Study(spark, data_dir))
