"""Meals as events: grouping items, isolation, neighbours and post-meal windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycoflow.functions.time import MICROS_PER_SECOND, to_micros
from glycoflow.operators.intervals import bucketed_range_join

MEAL_SUMS = ("calorie", "total_carb", "dietary_fiber", "sugar", "protein", "total_fat")
MEAL_COLUMNS = ("items", *MEAL_SUMS, "gi", "gl")
HOUR_MICROS = 3_600 * MICROS_PER_SECOND


def meal_totals(items: DataFrame, empty_sum: str = "zero") -> DataFrame:
    """One row per ``(subject_id, time_begin)``: item count, nutrient and GL sums, mean GI.

    Sums ignore nulls; with ``empty_sum='zero'`` a sum over only nulls is 0,
    with ``'null'`` it stays null. The mean GI is unweighted and null when no
    item has a GI. Items without a start time are left out.
    """

    def total(c: str):
        s = F.sum(c)
        return (F.coalesce(s, F.lit(0.0)) if empty_sum == "zero" else s).alias(c)

    return (
        items.where(F.col("time_begin").isNotNull())
        .groupBy("subject_id", "time_begin")
        .agg(
            F.count(F.lit(1)).alias("items"),
            *[total(c) for c in MEAL_SUMS],
            F.avg(F.col("gi").cast("double")).alias("gi"),
            total("gl"),
        )
        .select("subject_id", "time_begin", *MEAL_COLUMNS)
    )


def isolated_meals(meals: DataFrame, hours: float = 2.0) -> DataFrame:
    """Meals with no other meal of the subject starting strictly within ``hours`` either side.

    Adds ``prev_gap_s`` and ``next_gap_s``: seconds to the neighbouring meals
    among all meals. Meals are a few a day per subject, so the window over one
    subject's meals is small.
    """
    h = int(round(hours * HOUR_MICROS))
    d = meals.withColumn("_us", to_micros("time_begin"))
    near = Window.partitionBy("subject_id").orderBy("_us").rangeBetween(-(h - 1), h - 1)
    order = Window.partitionBy("subject_id").orderBy("_us")
    d = (
        d.withColumn("_near", F.count(F.lit(1)).over(near))
        .withColumn("prev_gap_s", ((F.col("_us") - F.lag("_us").over(order)) / MICROS_PER_SECOND).cast("long"))
        .withColumn("next_gap_s", ((F.lead("_us").over(order) - F.col("_us")) / MICROS_PER_SECOND).cast("long"))
    )
    return d.where(F.col("_near") == 1).drop("_near", "_us")


def readings_in_windows(
    windows: DataFrame,
    readings: DataFrame,
    lo: str,
    hi: str,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Pairs of window and reading with ``lo <= ts <= hi`` (``lo``/``hi`` in epoch micros).

    ``windows`` carries ``subject_id``, ``time_begin``, ``lo`` and ``hi``;
    ``readings`` carries ``subject_id``, ``ts`` and ``glucose``.
    """
    r = readings.select("subject_id", "ts", "glucose", to_micros("ts").alias("_t"))
    w = windows.select("subject_id", "time_begin", F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
    return bucketed_range_join(w, r, ["subject_id"], "_lo", "_hi", "_t", bucket_micros)


def window_glucose_stats(windows: DataFrame, readings: DataFrame, lo: str, hi: str) -> DataFrame:
    """Per window: first, last, maximum and count of the readings inside it."""
    j = readings_in_windows(windows, readings, lo, hi)
    return j.groupBy("subject_id", "time_begin").agg(
        F.min_by("glucose", "_t").alias("first_glucose"),
        F.max_by("glucose", "_t").alias("last_glucose"),
        F.max("glucose").alias("max_glucose"),
        F.count(F.lit(1)).alias("readings"),
    )
