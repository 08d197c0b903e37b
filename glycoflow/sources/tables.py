"""Access to the raw study tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glycoflow.sources.demographics import select_subjects

# Raw inputs of a cohort study, one dataset per table name.
RAW_TABLES = (
    "subjects",
    "cgm_export",
    "food_log",
    "gi_lookup",
    "gi_catalog",
    "gi_pages",
    "wrist_acc",
    "wrist_eda",
    "wrist_temp",
    "wrist_hr",
    "wrist_ibi",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters push down to the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy handle on the raw tables of one study folder, or on the rows of some ``subjects`` only.

    ``subjects`` is a list of ids or a DataFrame with ``subject_id``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, subjects=None):
        self.spark = spark
        self.data_dir = data_dir
        self.subjects_kept = subjects

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            table = read_table(self.spark, self.data_dir, name)
            if self.subjects_kept is None or "subject_id" not in table.columns:
                return table
            return select_subjects(table, self.subjects_kept)
        raise AttributeError(name)
