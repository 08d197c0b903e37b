"""Publishing the cleaned and derived tables as partitioned Parquet datasets.

Each entry names a job and the columns its table is partitioned by. Writing
replaces only the partitions present in the output, so a rerun after a stop
rewrites partitions instead of adding duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from glycoflow.plans import classifiers, enrichment, forecasting, ingest, meals, panel, signals
from glycoflow.plans.ingest import write_partitioned

# Table name: (job, partition columns).
TABLES = {
    "clean_glucose": (ingest.ingest_cgm_export_job, ["subject_id"]),
    "scaled_acc": (ingest.ingest_acc_counts_job, ["subject_id"]),
    "slow_sensors": (ingest.ingest_slow_sensors_job, ["metric", "subject_id"]),
    "heart_rate": (ingest.ingest_hr_series_job, ["subject_id"]),
    "clean_food_items": (ingest.accepted_food_items_job, ["subject_id"]),
    "food_quarantine": (ingest.food_log_quarantine_job, []),
    "activity": (signals.activity_magnitude_job, ["subject_id"]),
    "meal_response": (meals.meal_response_dataset_job, ["subject_id"]),
    "between_meals": (meals.between_meals_dataset_job, ["subject_id"]),
    "aligned_panel": (panel.aligned_panel_job, ["subject_id"]),
    "classifier_training": (classifiers.classifier_training_table_job, ["split"]),
    "classifier_comparison": (classifiers.compare_high_glucose_classifiers_job, []),
    "food_gi": (enrichment.gi_enrichment_job, ["subject_id"]),
    "gi_catalog_pages": (enrichment.catalog_from_pages_job, []),
    "ardl_grid_scores": (forecasting.ardl_grid_search_job, ["subject_id"]),
}


def publish(spark: SparkSession, data_dir: str, out_dir: str, names: Iterable[str] | None = None) -> list[str]:
    """Write the named tables (all by default) below ``out_dir``; returns the paths written."""
    written = []
    for name in names or TABLES:
        job, parts = TABLES[name]
        path = f"{out_dir.rstrip('/')}/{name}"
        df = job(spark, data_dir)
        if parts:
            write_partitioned(df, path, *parts)
        else:
            df.write.mode("overwrite").parquet(path)
        written.append(path)
    return written
