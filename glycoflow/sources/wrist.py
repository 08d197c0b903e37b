"""Wrist device signals: accelerometer counts, heart rate and the slow sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycoflow.functions.time import from_micros, parse_iso, parse_short_us, to_micros
from glycoflow.functions.units import counts_to_ms2
from glycoflow.operators.sequence import linear_fill, number_rows
from glycoflow.session import materialize

# Heart-rate rows per numbering block; bounds the rows one task sorts.
HR_BLOCK_ROWS = 200_000


def scaled_acc_rows(wrist_acc: DataFrame) -> DataFrame:
    """Accelerometer axes in m/s^2, row for row (copies kept)."""
    return wrist_acc.select(
        "subject_id",
        F.col("datetime").alias("ts"),
        counts_to_ms2(F.col("acc_x")).alias("x"),
        counts_to_ms2(F.col("acc_y")).alias("y"),
        counts_to_ms2(F.col("acc_z")).alias("z"),
    )


# Per-subject sensor files are laid out as .../NNN/<Metric>_NNN.csv.
SUBJECT_FILE_PATTERN = r"/(\d+)/[A-Za-z]+_(\d+)\.csv$"
SENSOR_CSV_COLUMNS = {
    "ACC": "datetime timestamp_ntz, acc_x double, acc_y double, acc_z double",
    "BVP": "datetime timestamp_ntz, bvp double",
    "EDA": "datetime timestamp_ntz, eda double",
    "TEMP": "datetime timestamp_ntz, temp double",
    "HR": "datetime string, hr double",
    "IBI": "datetime timestamp_ntz, ibi double",
}


def read_sensor_csv(spark, root: str, metric: str) -> DataFrame:
    """Read every subject's ``<Metric>_NNN.csv`` below ``root`` with the subject taken from the path.

    Header names may carry leading spaces; the schema is given explicitly, so
    nothing is inferred. ``row_no`` keeps each line's order within its file:
    rows are numbered inside each file split (in read order) and the splits are
    offset by the counts of the splits before them, so a long file is never
    sorted by one task.
    """
    df = (
        spark.read.schema(SENSOR_CSV_COLUMNS[metric])
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(f"{root.rstrip('/')}/*/{metric}_*.csv")
    )
    path = F.col("_metadata.file_path")
    df = df.withColumn("subject_id", F.regexp_extract(path, SUBJECT_FILE_PATTERN, 1).cast("long"))
    df = (
        df.withColumn("_file", path)
        .withColumn("_split", F.col("_metadata.file_block_start"))
        .withColumn("_order", F.monotonically_increasing_id())
    )
    df = number_rows(df, ["_file"], "_split", 1, pos_col="row_no", tie_cols=["_order"])
    return df.drop("_file", "_split", "_order")


def acc_counts(wrist_acc: DataFrame) -> DataFrame:
    """Accelerometer axes in m/s^2, one row per subject and time (uploaded-twice rows once)."""
    return scaled_acc_rows(wrist_acc).dropDuplicates(["subject_id", "ts"])


def signal_rows(df: DataFrame, value_col: str) -> DataFrame:
    """A slow sensor as ``(subject_id, ts, value)``, row for row (copies kept)."""
    return df.select("subject_id", F.col("datetime").alias("ts"), F.col(value_col).alias("value"))


def distinct_signal(df: DataFrame, value_col: str) -> DataFrame:
    """A slow sensor with exact repeat rows removed, as ``(subject_id, ts, value)``."""
    return signal_rows(df, value_col).distinct()


def slow_sensors(wrist_eda: DataFrame, wrist_temp: DataFrame, wrist_ibi: DataFrame) -> DataFrame:
    """Skin conductance, skin temperature and inter-beat intervals in one long table."""
    parts = [
        distinct_signal(wrist_eda, "eda").withColumn("metric", F.lit("eda")),
        distinct_signal(wrist_temp, "temp").withColumn("metric", F.lit("temp")),
        distinct_signal(wrist_ibi, "ibi").withColumn("metric", F.lit("ibi")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("metric", "subject_id", "ts", "value")


def hr_series(wrist_hr: DataFrame) -> DataFrame:
    """Heart rate with times parsed in either file layout.

    Subjects whose strings all read as ``YYYY-MM-DD hh:mm:ss`` keep them. The
    others write ``M/D/YY H:MM``: within each run of equal minutes (in line
    order) the first line keeps the minute and the rest are spread linearly up
    to the next present minute; lines after the last kept time take it. Their
    null rates are filled linearly by line position.
    """
    raw = wrist_hr.select("subject_id", "row_no", "datetime", F.col("hr").cast("double").alias("hr"))
    layout = raw.groupBy("subject_id").agg(
        F.bool_and(parse_iso(F.col("datetime"), sep=" ").isNotNull()).alias("iso_layout")
    )
    tagged = raw.join(layout, "subject_id", "left")
    iso = tagged.where(F.col("iso_layout")).select(
        "subject_id", "row_no", parse_iso(F.col("datetime"), sep=" ").alias("ts"), "hr"
    )
    short = tagged.where(~F.col("iso_layout")).withColumn("_m", to_micros(parse_short_us(F.col("datetime"))))
    # Line positions over every line of the subject; runs are maximal stretches
    # of consecutive lines with the same minute (gaps-and-islands on positions).
    # They are read several times below, so they are written once.
    short = materialize(number_rows(short, ["subject_id"], "row_no", HR_BLOCK_ROWS, pos_col="_line"))
    # The place of a line is its minute. Lines without one are spread by position, as a subject may have any number of them.
    short = short.withColumn("_place", F.coalesce("_m", -1 - F.floor(F.col("_line") / HR_BLOCK_ROWS)))
    in_minute = Window.partitionBy("subject_id", "_place").orderBy("_line")
    short = short.withColumn("_run", F.when(F.col("_m").isNotNull(), F.col("_line") - F.row_number().over(in_minute)))
    runs = short.where(F.col("_m").isNotNull()).groupBy("subject_id", "_place", "_run").agg(
        F.min("_line").alias("_start"), F.count(F.lit(1)).alias("_k")
    )
    next_run = Window.partitionBy("subject_id").orderBy("_start")
    runs = runs.withColumn("_m2", F.lead("_place").over(next_run))
    short = short.join(runs, ["subject_id", "_place", "_run"], "left")
    step = F.expr("((_line - _start) * (_m2 - _m)) div _k")
    ts = from_micros(F.when(F.col("_m2").isNull(), F.col("_m")).otherwise(F.col("_m") + step))
    short = short.select("subject_id", "row_no", "_line", ts.alias("ts"), "hr")
    short = linear_fill(short, ["subject_id"], "_line", "hr", HR_BLOCK_ROWS).select("subject_id", "row_no", "ts", "hr")
    return iso.unionByName(short)
