"""Glucose monitor exports: from raw export lines to one reading per subject and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycoflow.functions.time import parse_iso

# Lines 1-12 after the header of every export are device preamble.
PREAMBLE_ROWS = 12
READING_EVENT = "EGV"
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def glucose_number(text):
    """A glucose text as double when, trimmed, it is a plain decimal number; else null."""
    t = F.trim(text)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def parse_export_lines(export: DataFrame) -> DataFrame:
    """Classify each export line: preamble, non-reading, unparsable or a reading."""
    ts = parse_iso(F.col("ts_text"), sep="T")
    return export.select(
        "subject_id",
        "row_no",
        (F.col("row_no") <= PREAMBLE_ROWS).alias("is_preamble"),
        (F.col("event_type") == READING_EVENT).alias("is_reading"),
        ts.alias("ts"),
        glucose_number(F.col("glucose_value")).alias("glucose"),
    )


def marked_glucose(export: DataFrame) -> DataFrame:
    """Like ``clean_glucose``, with ``mark``: 'low' or 'high' where the monitor gave that word in place of a number."""
    lines = export.where((F.col("row_no") > PREAMBLE_ROWS) & (F.col("event_type") == READING_EVENT)).withColumn("ts", parse_iso(F.col("ts_text"), sep="T"))
    word = F.lower(F.trim("glucose_value"))
    value = F.struct(glucose_number(F.col("glucose_value")).alias("glucose"), F.when(word.isin("low", "high"), word).alias("mark"))
    return lines.where("ts is not null").groupBy("subject_id", "ts").agg(F.min_by(value, "row_no").alias("v")).select("subject_id", "ts", "v.*")


def clean_glucose(export: DataFrame) -> DataFrame:
    """One row per (subject_id, ts): the glucose of the lowest line number at that time.

    Preamble lines are dropped whatever they hold, then only reading lines with a
    parsable time are kept. ``Low``/``High`` and other non-numbers become null.
    The result does not depend on line arrival order: a backfilled line counts
    like any other, and repeated lines collapse.
    """
    lines = parse_export_lines(export)
    readings = lines.where(~F.col("is_preamble") & F.col("is_reading") & F.col("ts").isNotNull())
    return readings.groupBy("subject_id", "ts").agg(
        F.min_by(F.col("glucose"), F.col("row_no")).alias("glucose")
    )


def export_report(export: DataFrame) -> DataFrame:
    """Per subject: lines skipped as preamble, as non-readings and as unparsable times."""
    lines = parse_export_lines(export)
    body = ~F.col("is_preamble")
    return lines.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_preamble")).alias("preamble"),
        F.count_if(body & ~F.coalesce(F.col("is_reading"), F.lit(False))).alias("non_reading"),
        F.count_if(body & F.coalesce(F.col("is_reading"), F.lit(False)) & F.col("ts").isNull()).alias(
            "unparsable"
        ),
    )
