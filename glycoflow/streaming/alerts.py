"""Alerts for high glucose after meals while readings and meals arrive.

Both inputs are one stream, so each batch has one number and one checkpoint. A batch
stores its readings and meals, finds the meals it may have changed, and judges those anew from
all that is stored. Nothing has to arrive in order or in time: a late meal, an earlier reading or a
correction replaces the alert, or takes it back. A batch that runs again writes the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.functions.time import add_days, parse_iso, to_micros
from glycoflow.operators.events import HOUR_MICROS
from glycoflow.operators.intervals import bucketed_range_join
from glycoflow.session import new_work_dir
from glycoflow.sources.cgm import PREAMBLE_ROWS, READING_EVENT, glucose_number
from glycoflow.sources.tables import read_table
from glycoflow.streaming.ingest import CGM_EXPORT_SCHEMA, stream_source_path
from glycoflow.streaming.sinks import MergedTable, newest_version

THRESHOLD = 180.0
WINDOW_HOURS = 2.0
FOOD_TIMES_SCHEMA = "subject_id long, time_begin string"
EVENTS = "subject_id long, ts timestamp_ntz, row_no long, glucose double, high boolean"


def lowest_line(rows: DataFrame) -> DataFrame:
    """One row per reading time: that of the lowest export line."""
    first = rows.groupBy("subject_id", "ts").agg(F.min_by(F.struct("row_no", "glucose", "high"), "row_no").alias("v"))
    return first.select("subject_id", "ts", "v.*")


class MealAlerts:
    """The stored readings, meals and alerts below one folder."""

    def __init__(self, path: str, threshold: float = THRESHOLD, hours: float = WINDOW_HOURS):
        self.threshold, self.window = threshold, int(round(hours * HOUR_MICROS))
        self.readings = MergedTable(f"{path}/readings", EVENTS, lowest_line)
        self.meals = MergedTable(f"{path}/meals", "subject_id long, ts timestamp_ntz", lambda rows: rows.select("subject_id", "ts").distinct())
        self.judged = MergedTable(
            f"{path}/alerts", "subject_id long, ts timestamp_ntz, alert_ts timestamp_ntz, glucose double, gone boolean", newest_version(["subject_id", "ts"])
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per meal with a high reading: ``subject_id, time_begin, alert_ts, glucose``."""
        return self.judged.current(spark).select("subject_id", F.col("ts").alias("time_begin"), "alert_ts", "glucose")

    def events(self, export: DataFrame, food: DataFrame, subjects: DataFrame) -> DataFrame:
        """Export lines and diary lines as one stream of events; meals have no ``row_no``."""
        lines = export.where((F.col("row_no") > PREAMBLE_ROWS) & (F.col("event_type") == READING_EVENT))
        glucose = glucose_number(F.col("glucose_value"))
        high = F.coalesce((glucose >= self.threshold) | (F.lower(F.trim("glucose_value")) == "high"), F.lit(False))
        readings = lines.select("subject_id", parse_iso("ts_text", sep="T").alias("ts"), "row_no", glucose.alias("glucose"), high.alias("high"))
        clocks = subjects.select("subject_id", "food_clock_offset_days")
        days = F.coalesce("food_clock_offset_days", F.lit(0))
        meals = food.join(clocks, "subject_id", "left").select("subject_id", add_days(parse_iso("time_begin", sep=" "), days).alias("ts"))
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("row_no", "long"), ("glucose", "double"), ("high", "boolean"))]
        return readings.union(meals.select("subject_id", "ts", *nothing)).where("ts is not null")

    def _near(self, table: MergedTable, events: DataFrame, before: int, after: int) -> DataFrame:
        """Stored rows of the days around the events; only those folders are read."""
        spark = events.sparkSession
        days = events.select(F.explode(F.sequence(F.to_date(F.date_sub("ts", before)), F.to_date(F.date_add("ts", after)))).alias("d")).distinct()
        return table.settle(table.stored(spark, [r["d"] for r in days.collect()]))  # one value per calendar day

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch of events and judge the meals it touches."""
        spark = batch.sparkSession
        self.readings.merge(batch.where("row_no is not null"), batch_id)
        self.meals.merge(batch.where("row_no is null").select("subject_id", "ts").distinct(), batch_id)
        spread = -(-self.window // (24 * HOUR_MICROS))  # days that a window may reach into
        own = self.readings.stored(spark).where(F.col("b") == batch_id)
        windows = self._near(self.meals, own, spread, 0).select("subject_id", "ts", to_micros("ts").alias("lo"))
        met = bucketed_range_join(
            windows.withColumn("hi", F.col("lo") + self.window), own.select("subject_id", to_micros("ts").alias("t")), ["subject_id"], "lo", "hi", "t", HOUR_MICROS
        )
        fresh = self.meals.stored(spark).where(F.col("b") == batch_id).select("subject_id", "ts")
        touched = met.select("subject_id", "ts").union(fresh).distinct()
        readings = self._near(self.readings, touched, 0, spread).where("high").select("subject_id", F.col("ts").alias("alert_ts"), "glucose", to_micros("ts").alias("t"))
        windows = touched.withColumn("lo", to_micros("ts")).withColumn("hi", F.col("lo") + self.window)
        high = bucketed_range_join(windows, readings, ["subject_id"], "lo", "hi", "t", HOUR_MICROS)
        first = high.groupBy("subject_id", "ts").agg(F.min_by(F.struct("alert_ts", "glucose"), "t").alias("v"))
        judged = touched.join(first, ["subject_id", "ts"], "left").select("subject_id", "ts", "v.*", F.col("v").isNull().alias("gone"))
        self.judged.merge(judged, batch_id)


def run_alert_stream(alerts: MealAlerts, export: DataFrame, food: DataFrame, subjects: DataFrame, checkpoint: str):
    """Process all available input and return the finished query; a later call goes on where this one stopped."""
    query = (
        alerts.events(export, food, subjects)
        .writeStream.foreachBatch(alerts.take)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_files(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(path)


def stream_high_meal_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the glucose export and the food diary and return an alert for every meal followed by high glucose."""
    work = new_work_dir(spark, "meal-alerts")
    alerts = MealAlerts(work)
    export = read_files(spark, stream_source_path(data_dir, "cgm_export"), CGM_EXPORT_SCHEMA)
    food = read_files(spark, stream_source_path(data_dir, "food_log"), FOOD_TIMES_SCHEMA)
    run_alert_stream(alerts, export, food, read_table(spark, data_dir, "subjects"), f"{work}/checkpoint")
    return alerts.current(spark)
