"""Glycemic index files made elsewhere: per-subject lists without line numbers, and the catalog.

Text may hold commas, quotes and line breaks: it then stands in double quotes, with
quotes inside it doubled. A record is therefore not a line, and each file is read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycoflow.functions.time import parse_iso

# Text in quotes is kept as it is, empty text too; only an empty cell without quotes is null.
QUOTED_TEXT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
NO_TEXT = "\x00"  # what the reader takes for null, since an empty text must not be
MISSING = "NaN"


def read_quoted_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """All columns of CSV files as text, by the names of their header."""
    return spark.read.options(**{**QUOTED_TEXT, "multiLine": True, "nullValue": NO_TEXT, **options}).csv(path)


def read_gi_files(spark: SparkSession, path: str, subject_pattern: str = r"(\d+)[^/0-9]*$") -> DataFrame:
    """``subject_id, record, time_begin, gi_food, gi`` of files with the columns time_begin, GI_Food and GI.

    ``subject_pattern`` finds the subject in a file's path, by default its last number. ``record``
    numbers a file's records from 1. A time not in the form ``YYYY-MM-DD hh:mm:ss`` is null.
    """
    files = read_quoted_csv(spark, path).select("*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"))
    in_file = Window.partitionBy("file").orderBy("place")  # one subject's diary
    return files.select(
        F.regexp_extract(F.url_decode("file"), subject_pattern, 1).try_cast("long").alias("subject_id"),
        F.row_number().over(in_file).cast("long").alias("record"),
        parse_iso("time_begin", sep=" ").alias("time_begin"),
        F.col("GI_Food").alias("gi_food"),
        F.col("GI").try_cast("int").alias("gi"),
    )


def line_up_with_diary(records: DataFrame, food_log: DataFrame) -> DataFrame:
    """Add ``food_row_no``: the diary line at the same place as the record, null where the diary is shorter."""
    order = Window.partitionBy("subject_id").orderBy("row_no")
    lines = food_log.select("subject_id", F.col("row_no").alias("food_row_no"), F.row_number().over(order).cast("long").alias("record"))
    return records.join(lines, ["subject_id", "record"], "left")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The glycemic index catalog from a CSV file whose first column, the row number, has no name; 'NaN' is null."""
    cells = read_quoted_csv(spark, path)
    number = {c: F.when(F.trim(c) != MISSING, F.col(c).try_cast("double")) for c in ("gi", "carb_serving", "gl")}
    return cells.select(
        F.col(cells.columns[0]).try_cast("long").alias("catalog_row"),
        "food_name",
        number["gi"].cast("int").alias("gi"),
        "serving_size",
        number["carb_serving"].alias("carb_serving"),
        number["gl"].alias("gl"),
    )
