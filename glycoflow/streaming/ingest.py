"""Streaming ingest jobs with checkpoints, restartable at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.functions.units import counts_to_ms2
from glycoflow.session import new_work_dir
from glycoflow.sources.cgm import PREAMBLE_ROWS, READING_EVENT, glucose_number
from glycoflow.functions.time import parse_iso
from glycoflow.sources.tables import table_path
from glycoflow.streaming.sinks import AppendNewKeysTable, MergedTable

CGM_EXPORT_SCHEMA = (
    "subject_id long, row_no long, ts_text string, event_type string, event_subtype string, patient_info string, "
    "device_info string, source_device_id string, glucose_value string, transmitter_time long, transmitter_id string"
)
WRIST_ACC_SCHEMA = "subject_id long, datetime timestamp_ntz, acc_x byte, acc_y byte, acc_z byte"


def export_lines_to_readings(lines: DataFrame) -> DataFrame:
    """Reading lines with a parsable time, as ``subject_id, ts, glucose, row_no`` (row-local, stream-safe)."""
    ts = parse_iso(F.col("ts_text"), sep="T")
    return lines.where((F.col("row_no") > PREAMBLE_ROWS) & (F.col("event_type") == READING_EVENT)).select(
        "subject_id", ts.alias("ts"), glucose_number(F.col("glucose_value")).alias("glucose"), "row_no"
    ).where(F.col("ts").isNotNull())


def lowest_line_per_reading(rows: DataFrame) -> DataFrame:
    """One row per ``(subject_id, ts)``: the glucose and line number of the lowest line."""
    return rows.groupBy("subject_id", "ts").agg(
        F.min_by(F.struct("glucose", "row_no"), F.col("row_no")).alias("_m")
    ).select("subject_id", "ts", F.col("_m.glucose").alias("glucose"), F.col("_m.row_no").alias("row_no"))


def glucose_sink(path: str) -> MergedTable:
    return MergedTable(path, "subject_id long, ts timestamp_ntz, glucose double, row_no long", lowest_line_per_reading)


def run_cgm_stream(spark: SparkSession, source: DataFrame, sink_path: str, checkpoint: str):
    """Run the glucose stream until the available input is processed; returns the finished query."""
    sink = glucose_sink(sink_path)
    readings = export_lines_to_readings(source)
    q = (
        readings.writeStream.foreachBatch(lambda df, batch_id: sink.merge(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_cgm_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(CGM_EXPORT_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def clean_glucose_table(spark: SparkSession, sink_path: str) -> DataFrame:
    return glucose_sink(sink_path).current(spark).select("subject_id", "ts", "glucose")


def acc_rows(uploads: DataFrame) -> DataFrame:
    return uploads.select(
        "subject_id",
        F.col("datetime").alias("ts"),
        counts_to_ms2(F.col("acc_x")).alias("x"),
        counts_to_ms2(F.col("acc_y")).alias("y"),
        counts_to_ms2(F.col("acc_z")).alias("z"),
    ).where(F.col("ts").isNotNull())


def acc_sink(path: str) -> AppendNewKeysTable:
    return AppendNewKeysTable(path, "subject_id long, ts timestamp_ntz, x double, y double, z double", ["subject_id", "ts"])


def read_acc_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(WRIST_ACC_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def run_acc_stream(spark: SparkSession, source: DataFrame, sink_path: str, checkpoint: str):
    sink = acc_sink(sink_path)
    q = (
        acc_rows(source).writeStream.foreachBatch(lambda df, batch_id: sink.merge(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def scaled_acc_table(spark: SparkSession, sink_path: str) -> DataFrame:
    return acc_sink(sink_path).current(spark).select("subject_id", "ts", "x", "y", "z")


def stream_source_path(data_dir: str, name: str) -> str:
    """A path the file stream source can watch: the table's folder, or a glob for a one-file table."""
    path = table_path(data_dir, name)
    return path if path.endswith("/") else f"{path}*"


def stream_cgm_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the glucose export into a fresh sink and return the clean glucose table it holds."""
    work = new_work_dir(spark, "cgm-stream")
    run_cgm_stream(spark, read_cgm_stream(spark, stream_source_path(data_dir, "cgm_export")), f"{work}/table", f"{work}/checkpoint")
    return clean_glucose_table(spark, f"{work}/table")


def stream_sensor_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accelerometer uploads into a fresh sink and return the scaled table it holds."""
    work = new_work_dir(spark, "acc-stream")
    run_acc_stream(spark, read_acc_stream(spark, stream_source_path(data_dir, "wrist_acc")), f"{work}/table", f"{work}/checkpoint")
    return scaled_acc_table(spark, f"{work}/table")
