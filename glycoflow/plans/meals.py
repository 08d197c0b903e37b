"""Meal-level datasets: totals, isolation, post-meal glucose response and sensor means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycoflow.functions.time import MICROS_PER_SECOND, round_half_even, to_micros
from glycoflow.operators.events import (
    HOUR_MICROS,
    MEAL_SUMS,
    isolated_meals,
    readings_in_windows,
    window_glucose_stats,
)
from glycoflow.operators.intervals import closed_window_means, seconds_of
from glycoflow.plans.ingest import CLEAN_FOOD_CTE, CLEAN_GLUCOSE_CTE
from glycoflow.plans.study import Study

KEY = ["subject_id", "time_begin"]
NUTRIENT_COLUMNS = [*MEAL_SUMS, "gi", "gl"]
SENSOR_MEAN_COLUMNS = ["mean_temp", "mean_hr", "mean_acc", "mean_eda"]
# Searched-food names that mark the standard breakfast (case-sensitive).
STANDARD_MEAL_MARKERS = ("Partly Skimmed Milk", "Frosted Flakes")
CURVE_STEP_SECONDS = 300


def meal_sensor_means(study: Study, meals: DataFrame, window_hours: float = 2.0) -> DataFrame:
    """Mean temperature, heart rate, movement and skin conductance in ``[t, t + w]`` per meal."""
    w_sec = int(round(window_hours * 3600))
    windows = meals.select(*KEY).withColumn("_lo", seconds_of("time_begin")).withColumn(
        "_hi", F.col("_lo") + F.lit(w_sec)
    )
    out = meals.select(*KEY)
    for name in ("temp", "hr", "acc", "eda"):
        means = closed_window_means(windows, study.sensor_bins(name), ["subject_id"], KEY, "_lo", "_hi", f"mean_{name}")
        out = out.join(means, KEY, "left")
    return out.select(*KEY, *SENSOR_MEAN_COLUMNS)


def meal_response_dataset(study: Study, hours: float = 2.0, threshold: float | None = 180.0,
                          thresholds: DataFrame | None = None, sensors: bool = True) -> DataFrame:
    """One row per isolated meal: nutrients, glucose rise in ``[t, t + hours]``, sensor means, label.

    Without ``sensors`` the wrist signals, by far the largest tables, are not read and their means are left out.

    ``thresholds`` (``subject_id, threshold``) gives a per-subject threshold instead of the fixed one.
    """
    meals = study.meals_table
    iso = isolated_meals(meals, hours).select(*KEY)
    base = iso.join(meals, KEY, "inner")
    h = int(round(hours * HOUR_MICROS))
    windows = base.select(*KEY).withColumn("_lo", to_micros("time_begin")).withColumn("_hi", F.col("_lo") + h)
    stats = window_glucose_stats(windows, study.readings, "_lo", "_hi")
    d = base.join(stats, KEY, "left")
    if sensors:
        d = d.join(meal_sensor_means(study, iso), KEY, "left")
    if thresholds is not None:
        d = d.join(thresholds.select("subject_id", "threshold"), "subject_id", "left")
        limit = F.col("threshold")
    else:
        limit = F.lit(threshold)
    d = d.withColumn("start_glucose", F.col("first_glucose")).withColumn(
        "diff_glucose", F.col("max_glucose") - F.col("first_glucose")
    )
    d = d.withColumn("high_glucose", F.coalesce(F.col("max_glucose") >= limit, F.lit(False)))
    extra = ["threshold"] if thresholds is not None else []
    return d.select(
        *KEY, *NUTRIENT_COLUMNS, "start_glucose", "max_glucose", "diff_glucose",
        *(SENSOR_MEAN_COLUMNS if sensors else []), "high_glucose", *extra,
    )


def between_meals_dataset(study: Study, hours: float = 2.0, threshold: float = 180.0, sensors: bool = True) -> DataFrame:
    """One row per isolated meal describing glucose from it to the next isolated meal, both ends included.

    Without ``sensors`` the wrist signals are not read and their means are left out.
    """
    meals = study.meals_table
    iso = isolated_meals(meals, hours).select(*KEY)
    nxt = Window.partitionBy("subject_id").orderBy("time_begin")
    iso = iso.withColumn("_next", F.lead("time_begin").over(nxt))
    last_reading = study.readings.groupBy("subject_id").agg(F.max(to_micros("ts")).alias("_last"))
    windows = (
        iso.join(last_reading, "subject_id", "left")
        .withColumn("_lo", to_micros("time_begin"))
        .withColumn("_hi", F.coalesce(to_micros("_next"), F.col("_last")))
    )
    stats = window_glucose_stats(windows, study.readings, "_lo", "_hi")
    d = iso.select(*KEY).join(meals, KEY, "inner").join(stats, KEY, "left")
    means = SENSOR_MEAN_COLUMNS if sensors else []
    if sensors:
        d = d.join(meal_sensor_means(study, iso.select(*KEY)), KEY, "left")
        d = d.withColumns({c: F.when(F.col("readings").isNotNull(), F.col(c)) for c in means})
    d = (
        d.withColumn("glu_at_first_meal", F.col("first_glucose"))
        .withColumn("glu_at_next_meal", F.col("last_glucose"))
        .withColumn("max_glu_post_meal", F.col("max_glucose"))
        .withColumn("diff_glucose", F.col("max_glucose") - F.col("first_glucose"))
        .withColumn("high_glucose", F.coalesce(F.col("max_glucose") >= F.lit(threshold), F.lit(False)))
    )
    return d.select(
        *KEY, *NUTRIENT_COLUMNS, "glu_at_first_meal", "glu_at_next_meal", "max_glu_post_meal", "diff_glucose",
        *means, "high_glucose",
    )


def meal_response_shape(study: Study, hours: float = 3.0) -> DataFrame:
    """When glucose starts to rise after each isolated meal, when it is back, and the area between.

    The level is that of the first reading. ``rise_s`` leads to the last reading at or below it before the
    (earliest) peak, ``return_s`` to the first one after it. ``area`` lies under the curve and above the level, in mg/dL times
    hours, with straight lines between readings. Where the first reading is the peak there is no rise.
    """
    iso = isolated_meals(study.meals_table, hours).select(*KEY)
    windows = iso.withColumn("_lo", to_micros("time_begin")).withColumn("_hi", F.col("_lo") + int(round(hours * HOUR_MICROS)))
    curve = readings_in_windows(windows, study.readings, "_lo", "_hi")
    whole = Window.partitionBy(*KEY)
    order = whole.orderBy("_t")
    curve = curve.withColumns({"_level": F.min_by("glucose", "_t").over(whole), "_highest": F.max("glucose").over(whole)})
    curve = curve.withColumns({
        "_peak": F.min(F.when(F.col("glucose") == F.col("_highest"), F.col("_t"))).over(whole),
        "_a": F.lag(F.col("glucose") - F.col("_level")).over(order),
        "_b": F.col("glucose") - F.col("_level"),
        "_hours": (F.col("_t") - F.lag("_t").over(order)) / HOUR_MICROS,
    })
    top = F.greatest("_a", "_b")
    # Where the line crosses the level, only the triangle above it counts.
    above = F.when(F.col("_a") * F.col("_b") < 0, top * top / (2 * (F.abs("_a") + F.abs("_b")))).otherwise(
        (F.greatest("_a", F.lit(0.0)) + F.greatest("_b", F.lit(0.0))) / 2
    )
    low = F.col("_b") <= 0
    seconds = (F.col("_t") - to_micros("time_begin")) / MICROS_PER_SECOND
    shape = curve.groupBy(*KEY).agg(
        F.first("_level").alias("start_glucose"),
        F.max(F.when(low & (F.col("_t") < F.col("_peak")), seconds)).cast("long").alias("rise_s"),
        F.min(F.when(low & (F.col("_t") > F.col("_peak")), seconds)).cast("long").alias("_back"),
        F.coalesce(F.sum(above * F.col("_hours")), F.lit(0.0)).alias("area"),
    )
    shape = shape.withColumn("return_s", F.when(F.col("rise_s").isNotNull(), F.col("_back")))
    return iso.join(shape, KEY, "left").select(*KEY, "start_glucose", "rise_s", "return_s", "area")


def response_curves(study: Study, meals: DataFrame, duration_hours: float = 2.0) -> DataFrame:
    """Readings in ``[t, t + d]`` per meal, with the offset from the curve's first reading.

    The offset is rounded to the nearest 5 minutes, halves to even.
    """
    d = int(round(duration_hours * HOUR_MICROS))
    windows = meals.select(*KEY).withColumn("_lo", to_micros("time_begin")).withColumn("_hi", F.col("_lo") + d)
    j = readings_in_windows(windows, study.readings, "_lo", "_hi")
    curve = Window.partitionBy(*KEY)
    j = j.withColumn("_first", F.min("_t").over(curve)).withColumn(
        "_first_glucose", F.min_by("glucose", "_t").over(curve)
    )
    offset = round_half_even(F.col("_t") - F.col("_first"), CURVE_STEP_SECONDS * MICROS_PER_SECOND)
    return j.withColumn("offset_s", (offset / MICROS_PER_SECOND).cast("long")).select(
        *KEY, "ts", "offset_s", "glucose", "_first_glucose"
    )


def meal_response_curves(study: Study, duration_hours: float = 2.0) -> DataFrame:
    return response_curves(study, study.meals, duration_hours).drop("_first_glucose")


def standard_meals(study: Study) -> DataFrame:
    """Distinct meals containing a standard-breakfast item."""
    cond = F.lit(False)
    for marker in STANDARD_MEAL_MARKERS:
        cond = cond | F.col("searched_food").contains(marker)
    return study.items.where(cond & F.col("time_begin").isNotNull()).select(*KEY).distinct()


def standard_meal_curves(study: Study, duration_hours: float = 3.0) -> DataFrame:
    c = response_curves(study, standard_meals(study), duration_hours)
    return c.withColumn("glucose_change", F.col("glucose") - F.col("_first_glucose")).drop("_first_glucose")


def meal_curve_matrix(study: Study, duration_hours: float = 2.0) -> DataFrame:
    """One row per meal with readings; ``g_N`` is the glucose at offset N seconds (earliest reading wins)."""
    steps = int(round(duration_hours * 3600)) // CURVE_STEP_SECONDS
    offsets = [i * CURVE_STEP_SECONDS for i in range(steps + 1)]
    c = meal_response_curves(study, duration_hours)
    cell = c.groupBy(*KEY, "offset_s").agg(F.min_by("glucose", "ts").alias("g"))
    wide = cell.groupBy(*KEY).pivot("offset_s", offsets).agg(F.first("g"))
    return wide.select(*KEY, *[F.col(str(o)).cast("double").alias(f"g_{o}") for o in offsets])


def subject_meal_response_summary(study: Study) -> DataFrame:
    """Per subject: meals, meals with readings, mean and max rise, and the share that went high."""
    d = meal_response_dataset(study, sensors=False)
    agg = d.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("meals"),
        F.count("max_glucose").alias("with_readings"),
        F.avg("diff_glucose").alias("mean_rise"),
        F.max("diff_glucose").alias("max_rise"),
        F.count_if(F.col("high_glucose")).alias("_high"),
    )
    agg = agg.withColumn("high_share", F.try_divide(F.col("_high").cast("double"), F.col("with_readings")))
    r = study.roster.select("subject_id", "gender", "hba1c")
    return agg.join(r, "subject_id", "left").select(
        "subject_id", "gender", "hba1c", "meals", "with_readings", "mean_rise", "max_rise", "high_share"
    )


def daily_glucose_summary(study: Study) -> DataFrame:
    """Per subject and day: glucose statistics next to the meals and carbohydrates of that day."""
    g = study.glucose.groupBy("subject_id", F.to_date("ts").alias("date")).agg(
        F.count("glucose").alias("readings"),
        F.avg("glucose").alias("mean_glucose"),
        F.min("glucose").alias("min_glucose"),
        F.max("glucose").alias("max_glucose"),
    )
    m = study.meals.groupBy("subject_id", F.to_date("time_begin").alias("date")).agg(
        F.count(F.lit(1)).alias("meals"), F.sum("total_carb").alias("total_carb")
    )
    d = g.join(m, ["subject_id", "date"], "full")
    return d.select(
        "subject_id",
        "date",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        "mean_glucose",
        "min_glucose",
        "max_glucose",
        F.coalesce(F.col("meals"), F.lit(0)).cast("long").alias("meals"),
        F.coalesce(F.col("total_carb"), F.lit(0.0)).alias("total_carb"),
    )


# Jobs over one study folder.


def meal_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).meals


def isolated_meals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return isolated_meals(Study(spark, data_dir).meals).select(*KEY, "prev_gap_s", "next_gap_s")


def meal_sensor_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return meal_sensor_means(s, s.meals_table)


def meal_response_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return meal_response_dataset(Study(spark, data_dir))


def between_meals_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return between_meals_dataset(Study(spark, data_dir))


def meal_response_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return meal_response_curves(Study(spark, data_dir))


def standard_meal_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_meal_curves(Study(spark, data_dir))


def meal_curve_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return meal_curve_matrix(Study(spark, data_dir))


def subject_meal_response_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_meal_response_summary(Study(spark, data_dir))


def meal_response_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return meal_response_shape(Study(spark, data_dir))


def daily_glucose_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_glucose_summary(Study(spark, data_dir))


# Reference SQL (DuckDB, over the raw tables as views of the same names).

MEALS_CTE = f"""{CLEAN_FOOD_CTE},
meals AS (
  SELECT subject_id, time_begin, count(*) AS items,
    coalesce(sum(calorie), 0) AS calorie, coalesce(sum(total_carb), 0) AS total_carb,
    coalesce(sum(dietary_fiber), 0) AS dietary_fiber, coalesce(sum(sugar), 0) AS sugar,
    coalesce(sum(protein), 0) AS protein, coalesce(sum(total_fat), 0) AS total_fat,
    avg(CAST(gi AS DOUBLE)) AS gi, coalesce(sum(gl), 0) AS gl
  FROM clean_food WHERE time_begin IS NOT NULL GROUP BY subject_id, time_begin
)"""

MEAL_TOTALS_SQL = f"WITH {MEALS_CTE} SELECT * FROM meals"

ISOLATED_MEALS_SQL = f"""
WITH {MEALS_CTE},
w AS (
  SELECT subject_id, time_begin,
    count(*) OVER (PARTITION BY subject_id ORDER BY epoch_us(time_begin)
                   RANGE BETWEEN 7199999999 PRECEDING AND 7199999999 FOLLOWING) AS near,
    CAST((epoch_us(time_begin) - lag(epoch_us(time_begin)) OVER (PARTITION BY subject_id ORDER BY time_begin)) / 1000000 AS BIGINT) AS prev_gap_s,
    CAST((lead(epoch_us(time_begin)) OVER (PARTITION BY subject_id ORDER BY time_begin) - epoch_us(time_begin)) / 1000000 AS BIGINT) AS next_gap_s
  FROM meals
)
SELECT subject_id, time_begin, prev_gap_s, next_gap_s FROM w WHERE near = 1"""

_CURVES_CTE = """
{name} AS (
  SELECT m.subject_id, m.time_begin, g.ts, g.glucose,
    min(g.ts) OVER (PARTITION BY m.subject_id, m.time_begin) AS first_ts,
    arg_min(g.glucose, g.ts) OVER (PARTITION BY m.subject_id, m.time_begin) AS first_glucose
  FROM {meals} m JOIN clean_glucose g
    ON g.subject_id = m.subject_id AND g.glucose IS NOT NULL
   AND g.ts >= m.time_begin AND g.ts <= m.time_begin + INTERVAL {hours} HOUR
)"""

_OFFSET = "CAST(round_even((epoch_us(ts) - epoch_us(first_ts)) / 300000000.0, 0) * 300 AS BIGINT)"

MEAL_RESPONSE_CURVES_SQL = f"""
WITH {MEALS_CTE}, {CLEAN_GLUCOSE_CTE}, {_CURVES_CTE.format(name='curves', meals='meals', hours=2)}
SELECT subject_id, time_begin, ts, {_OFFSET} AS offset_s, glucose FROM curves"""

STANDARD_MEAL_CURVES_SQL = f"""
WITH {CLEAN_FOOD_CTE}, {CLEAN_GLUCOSE_CTE},
standard AS (
  SELECT DISTINCT subject_id, time_begin FROM clean_food
  WHERE time_begin IS NOT NULL AND (contains(searched_food, 'Partly Skimmed Milk') OR contains(searched_food, 'Frosted Flakes'))
),
{_CURVES_CTE.format(name='curves', meals='standard', hours=3)}
SELECT subject_id, time_begin, ts, {_OFFSET} AS offset_s, glucose, glucose - first_glucose AS glucose_change FROM curves"""

MEAL_CURVE_MATRIX_SQL = f"""
WITH {MEALS_CTE}, {CLEAN_GLUCOSE_CTE}, {_CURVES_CTE.format(name='curves', meals='meals', hours=2)},
cells AS (
  SELECT subject_id, time_begin, {_OFFSET} AS offset_s, arg_min(glucose, ts) AS g
  FROM curves GROUP BY subject_id, time_begin, offset_s
)
SELECT subject_id, time_begin,
  {", ".join(f"max(CASE WHEN offset_s = {o} THEN g END) AS g_{o}" for o in range(0, 7201, 300))}
FROM cells GROUP BY subject_id, time_begin"""

DAILY_GLUCOSE_SUMMARY_SQL = f"""
WITH {MEALS_CTE}, {CLEAN_GLUCOSE_CTE},
g AS (
  SELECT subject_id, CAST(ts AS DATE) AS date, count(glucose) AS readings, avg(glucose) AS mean_glucose,
    min(glucose) AS min_glucose, max(glucose) AS max_glucose
  FROM clean_glucose GROUP BY 1, 2
),
m AS (SELECT subject_id, CAST(time_begin AS DATE) AS date, count(*) AS meals, sum(total_carb) AS total_carb FROM meals GROUP BY 1, 2)
SELECT coalesce(g.subject_id, m.subject_id) AS subject_id, coalesce(g.date, m.date) AS date,
  CAST(coalesce(g.readings, 0) AS BIGINT) AS readings, g.mean_glucose, g.min_glucose, g.max_glucose,
  CAST(coalesce(m.meals, 0) AS BIGINT) AS meals, coalesce(m.total_carb, 0.0) AS total_carb
FROM g FULL OUTER JOIN m ON g.subject_id = m.subject_id AND g.date = m.date"""


def meal_time_to_peak(study: Study, hours: float = 2.0) -> DataFrame:
    """Per isolated meal: the highest glucose in ``[t, t + hours]`` and the seconds until it was first reached."""
    iso = isolated_meals(study.meals, hours).select(*KEY)
    h = int(round(hours * HOUR_MICROS))
    windows = iso.withColumn("_lo", to_micros("time_begin")).withColumn("_hi", F.col("_lo") + h)
    j = readings_in_windows(windows, study.readings, "_lo", "_hi")
    # Highest glucose first, then the earliest time among equal peaks.
    best = F.max(F.struct(F.col("glucose").alias("g"), (-F.col("_t")).alias("neg_t")))
    peak = j.groupBy(*KEY).agg(best.alias("_p"), F.min("_lo").alias("_lo"))
    peak = peak.select(
        *KEY,
        F.col("_p.g").alias("peak_glucose"),
        ((-F.col("_p.neg_t") - F.col("_lo")) / MICROS_PER_SECOND).cast("long").alias("time_to_peak_s"),
    )
    return iso.join(peak, KEY, "left")


def meal_time_to_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return meal_time_to_peak(Study(spark, data_dir))


MEAL_TIME_TO_PEAK_SQL = f"""
WITH {MEALS_CTE}, {CLEAN_GLUCOSE_CTE},
iso AS (
  SELECT subject_id, time_begin FROM (
    SELECT subject_id, time_begin, count(*) OVER (PARTITION BY subject_id ORDER BY epoch_us(time_begin)
      RANGE BETWEEN 7199999999 PRECEDING AND 7199999999 FOLLOWING) AS near FROM meals) WHERE near = 1
),
r AS (
  SELECT i.subject_id, i.time_begin, g.ts, g.glucose FROM iso i JOIN clean_glucose g
    ON g.subject_id = i.subject_id AND g.glucose IS NOT NULL
   AND g.ts >= i.time_begin AND g.ts <= i.time_begin + INTERVAL 2 HOUR
),
p AS (SELECT subject_id, time_begin, max(glucose) AS peak_glucose FROM r GROUP BY 1, 2),
t AS (
  SELECT r.subject_id, r.time_begin, p.peak_glucose, min(r.ts) AS peak_ts
  FROM r JOIN p ON p.subject_id = r.subject_id AND p.time_begin = r.time_begin AND r.glucose = p.peak_glucose
  GROUP BY 1, 2, 3
)
SELECT i.subject_id, i.time_begin, t.peak_glucose,
  CAST((epoch_us(t.peak_ts) - epoch_us(i.time_begin)) / 1000000 AS BIGINT) AS time_to_peak_s
FROM iso i LEFT JOIN t ON t.subject_id = i.subject_id AND t.time_begin = i.time_begin"""
