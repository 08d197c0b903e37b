"""Alignment of the wrist signals and the food diary to the glucose readings.

Each reading (anchor) owns the interval from the previous reading of the
subject, exclusive, to itself, inclusive; the first owns the five minutes
before it. Samples after the last reading belong to no anchor. The intervals
tile the time line, so each sample lands in at most one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycoflow.functions.time import MICROS_PER_SECOND, round_time, to_micros
from glycoflow.operators.intervals import bucketed_range_join, right_closed_stats, seconds_of
from glycoflow.plans.study import Study
from glycoflow.session import SHORT_ROWS_CONF, materialize

ANCHOR = ["subject_id", "ts"]
SENSORS = ("hr", "eda", "temp", "acc")
FOOD_SUMS = ("calorie", "total_carb", "dietary_fiber", "sugar", "protein", "total_fat")
FIRST_INTERVAL_SECONDS = 300
MISSED_BEAT_MICROS = 20_000
PANEL_VALUES = ["glucose", "hr", "eda", "temp", "acc", *FOOD_SUMS, "gi", "gl"]


def anchor_intervals(glucose: DataFrame) -> DataFrame:
    """Readings with their interval ``(_lo, _hi]`` in epoch seconds.

    One subject's readings come every five minutes (about 105,000 a year), so
    the window that finds the previous reading works on a small partition.
    """
    w = Window.partitionBy("subject_id").orderBy("ts")
    d = glucose.withColumn("_hi", seconds_of("ts"))
    return d.withColumn("_lo", F.coalesce(F.lag("_hi").over(w), F.col("_hi") - FIRST_INTERVAL_SECONDS))


def sensor_interval_stats(study: Study, anchors: DataFrame, name: str) -> DataFrame:
    return right_closed_stats(anchors, study.sensor_bins(name), ["subject_id"], ANCHOR, "_lo", "_hi")


def samples_in_intervals(samples: DataFrame, anchors: DataFrame) -> DataFrame:
    """The samples of each anchor's interval, with the anchor's ``subject_id, ts`` and their own time as ``sample_us``."""
    intervals = anchor_intervals(anchors).select(*ANCHOR, "_lo", "_hi")
    # Bounds are whole seconds, so a sample lies in (_lo, _hi] exactly if its time rounded up does.
    timed = samples.withColumn("sample_us", to_micros("ts")).withColumn("_t", F.ceil(F.col("sample_us") / F.lit(MICROS_PER_SECOND))).drop("ts")
    return bucketed_range_join(intervals, timed, ["subject_id"], "_lo", "_hi", "_t", 600, lo_closed=False)


def align_samples(samples: DataFrame, anchors: DataFrame, **aggregates: Column) -> DataFrame:
    """Per anchor ``(subject_id, ts)``, the caller's aggregates of the samples in its interval.

    ``aggregates`` are Spark aggregates over the columns of ``samples`` by output
    name, such as ``spread=F.stddev("value")``. ``samples`` has ``subject_id`` and
    ``ts``. Anchors without samples are kept with nulls.
    """
    found = samples_in_intervals(samples, anchors).groupBy(*ANCHOR).agg(*[value.alias(name) for name, value in aggregates.items()])
    return anchors.select(*ANCHOR).join(found, ANCHOR, "left")


def heart_rate_variability(study: Study, **aggregates: Column) -> DataFrame:
    """Per glucose reading, the variability of the heart beats in its interval.

    ``sdnn`` is the standard deviation of the inter-beat intervals, ``rmssd`` the root mean square of the
    change from beat to beat. Beats are missed now and then, so two count as neighbours only if the time
    between them is the later one's interval, to within 20 ms. Further ``aggregates`` may use
    ``value`` (the interval in seconds) and ``change`` (null unless the beat before is a neighbour).
    """
    beats = samples_in_intervals(study.ibi, study.glucose)
    order = Window.partitionBy(*ANCHOR).orderBy("sample_us")
    apart = F.col("sample_us") - F.lag("sample_us").over(order) - F.round(F.col("value") * MICROS_PER_SECOND)
    beats = beats.withColumn("change", F.when(F.abs(apart) <= MISSED_BEAT_MICROS, F.col("value") - F.lag("value").over(order)))
    found = beats.groupBy(*ANCHOR).agg(
        F.count("*").alias("beats"),
        F.avg("value").alias("mean_ibi"),
        F.stddev_samp("value").alias("sdnn"),
        F.count("change").alias("pairs"),
        F.sqrt(F.avg(F.col("change") * F.col("change"))).alias("rmssd"),
        *[value.alias(name) for name, value in aggregates.items()],
    )
    return study.glucose.select(*ANCHOR).join(found, ANCHOR, "left").fillna(0, ["beats", "pairs"])


def food_interval_totals(study: Study, anchors: DataFrame) -> DataFrame:
    """Food totals of the items whose start falls in each anchor's interval (0 when none)."""
    items = study.items.where(F.col("time_begin").isNotNull()).select(
        "subject_id", seconds_of("time_begin").alias("_t"), *FOOD_SUMS, "gi", "gl"
    )
    a = anchors.select(*ANCHOR, "_lo", "_hi")
    j = bucketed_range_join(a, items, ["subject_id"], "_lo", "_hi", "_t", 3600, lo_closed=False)
    return j.groupBy(*ANCHOR).agg(
        *[F.sum(c).alias(c) for c in FOOD_SUMS], F.avg(F.col("gi").cast("double")).alias("gi"), F.sum("gl").alias("gl")
    )


def aligned_panel(study: Study) -> DataFrame:
    anchors = anchor_intervals(study.glucose)
    d = anchors
    for name in SENSORS:
        st = sensor_interval_stats(study, anchors, name)
        d = d.join(st.select(*ANCHOR, F.try_divide(F.col("s"), F.col("n")).alias(name)), ANCHOR, "left")
    food = food_interval_totals(study, anchors)
    d = d.join(food, ANCHOR, "left")
    for c in (*FOOD_SUMS, "gi", "gl"):
        d = d.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    first = F.min("_hi").over(Window.partitionBy("subject_id"))
    d = d.withColumn("ts_rounded", round_time("ts", 300)).withColumn("elapsed_s", (F.col("_hi") - first).cast("long"))
    return d.select("subject_id", "ts", "ts_rounded", "elapsed_s", *PANEL_VALUES)


def align_sensor_to_glucose(study: Study) -> DataFrame:
    """Long form: per anchor and wrist signal, count, mean, min and max of the interval's samples."""
    anchors = anchor_intervals(study.glucose).select(*ANCHOR, "_lo", "_hi")
    out = None
    for name in SENSORS:
        st = sensor_interval_stats(study, anchors, name)
        part = anchors.join(st, ANCHOR, "left").select(
            *ANCHOR,
            F.lit(name).alias("metric"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            F.try_divide(F.col("s"), F.col("n")).alias("mean"),
            F.when(F.col("n") > 0, F.col("mn")).alias("min"),
            F.when(F.col("n") > 0, F.col("mx")).alias("max"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def forecast_panel(study: Study) -> DataFrame:
    """Complete panel rows, numbered per subject in time order (``pos`` from 1, ``n`` kept rows)."""
    p = aligned_panel(study).drop("ts_rounded", "elapsed_s").dropna(how="any")
    w = Window.partitionBy("subject_id").orderBy("ts")
    p = p.withColumn("pos", F.row_number().over(w).cast("long")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("subject_id"))
    )
    return p.select("subject_id", "ts", "pos", "n", *PANEL_VALUES)


def written_forecast_panel(study: Study) -> DataFrame:
    """The forecast panel, computed now and written once; faster than ``forecast_panel`` where samples are many."""
    return materialize(forecast_panel(study), SHORT_ROWS_CONF)


# Splits and folds over the forecast panel, from each row's position and the series length.


def chronological_split(panel: DataFrame, f: float = 0.2) -> DataFrame:
    """The last ``ceil(f * n)`` rows of each subject are 'test', the rest 'train'."""
    test_rows = F.ceil(F.col("n") * F.lit(f))
    return panel.withColumn(
        "split", F.when(F.col("pos") > F.col("n") - test_rows, F.lit("test")).otherwise(F.lit("train"))
    )


def head_tail_split(panel: DataFrame, y: float = 0.8) -> DataFrame:
    """First ``round(y * n)`` rows 'train', last ``round((1 - y) * n)`` 'test' (halves to even, disjoint)."""
    train_rows = F.bround(F.col("n") * F.lit(y), 0)
    test_rows = F.bround(F.col("n") * F.lit(1 - y), 0)
    split = F.when(F.col("pos") <= train_rows, F.lit("train")).when(
        (test_rows > 0) & (F.col("pos") > F.col("n") - test_rows), F.lit("test")
    )
    return panel.withColumn("split", split).where(F.col("split").isNotNull())


def contiguous_folds(panel: DataFrame, k: int = 5) -> DataFrame:
    """Contiguous folds 0..k-1 in time order; the first ``n mod k`` folds hold one extra row."""
    q = F.floor(F.col("n") / k)
    r = F.col("n") - q * k
    i = F.col("pos") - 1
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q))
    return panel.withColumn("fold", fold.cast("int"))


def expanding_folds(panel: DataFrame, m: int = 5) -> DataFrame:
    """Fold ``i`` validates ``s = n // (m + 1)`` rows ending ``(m - i - 1) * s`` rows before the end
    and trains on every row before them. Rows after the fold's block are absent."""
    s = F.floor(F.col("n") / (m + 1))
    d = panel.where(s > 0).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    start = F.col("n") - (F.lit(m) - F.col("fold")) * s + 1
    end = F.col("n") - (F.lit(m - 1) - F.col("fold")) * s
    role = F.when(F.col("pos") < start, F.lit("train")).when(F.col("pos") <= end, F.lit("validation"))
    return d.withColumn("role", role).where(F.col("role").isNotNull()).withColumn("fold", F.col("fold").cast("int"))


def lag_features(panel: DataFrame, target: str = "glucose", inputs=("total_carb",), p: int = 5, q: int = 5) -> DataFrame:
    """Target lags 1..p and input lags 0..q per subject by panel position; rows with every lag present."""
    w = Window.partitionBy("subject_id").orderBy("pos")
    cols = [F.lag(target, k).over(w).alias(f"{target}_l{k}") for k in range(1, p + 1)]
    for c in inputs:
        cols += [(F.col(c) if k == 0 else F.lag(c, k).over(w)).alias(f"{c}_l{k}") for k in range(0, q + 1)]
    d = panel.select("subject_id", "pos", target, *cols)
    return d.where(F.col("pos") > max(p, q))


def aligned_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned_panel(Study(spark, data_dir))


def heart_rate_variability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heart_rate_variability(Study(spark, data_dir))


def align_sensor_to_glucose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_sensor_to_glucose(Study(spark, data_dir))


def forecast_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_panel(Study(spark, data_dir))


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chronological_split(forecast_panel(Study(spark, data_dir))).select("subject_id", "ts", "split")


def head_tail_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return head_tail_split(forecast_panel(Study(spark, data_dir))).select("subject_id", "ts", "split")


def contiguous_kfold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contiguous_folds(forecast_panel(Study(spark, data_dir))).select("subject_id", "ts", "fold")


def expanding_window_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expanding_folds(forecast_panel(Study(spark, data_dir))).select("subject_id", "fold", "ts", "role")


def lag_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_features(forecast_panel(Study(spark, data_dir)))
