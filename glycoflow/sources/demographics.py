"""Subject demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Abbreviated genders written out in full.
GENDER_NAMES = {"M": "MALE", "F": "FEMALE"}


def subject_roster(subjects: DataFrame) -> DataFrame:
    """Demographics with gender trimmed, upper-cased and written out in full."""
    g = F.upper(F.trim(F.col("gender")))
    for short, full in GENDER_NAMES.items():
        g = F.when(g == short, F.lit(full)).otherwise(g)
    return subjects.select(
        "subject_id",
        g.alias("gender"),
        F.col("hba1c").cast("double").alias("hba1c"),
        F.col("food_clock_offset_days").cast("int").alias("food_clock_offset_days"),
    )


def select_subjects(df: DataFrame, subjects) -> DataFrame:
    """Keep the rows of the given subjects: a DataFrame with ``subject_id`` or a list of ids (semi-join)."""
    if isinstance(subjects, DataFrame):
        return df.join(subjects.select("subject_id").distinct(), "subject_id", "left_semi")
    return df.where(F.col("subject_id").isin(list(subjects)))
