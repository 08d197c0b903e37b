"""Profiling jobs: percentiles, histograms, series summaries, coverage and value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycoflow.functions.time import calendar_columns, from_micros, to_micros
from glycoflow.functions.units import magnitude
from glycoflow.operators.sequence import gaps
from glycoflow.plans.ingest import CLEAN_GLUCOSE_CTE, HR_SERIES_SQL, SUBJECT_ROSTER_SQL
from glycoflow.plans.study import Study

# Glucose range bins, right-closed: (0, 60], then steps of 10 up to (190, 200].
RANGE_BIN_EDGES = [0, 60, 70, 80, 90, 100, 110, 120, 130, 140, 150, 160, 170, 180, 190, 200]
DEFAULT_PERCENTILES = {"p5": 0.05, "p80": 0.80, "p95": 0.95}


def glucose_percentiles(study: Study) -> DataFrame:
    """Exact per-subject percentiles with linear interpolation between order statistics."""
    r = study.readings
    return r.groupBy("subject_id").agg(
        F.count("glucose").alias("n"),
        *[F.percentile("glucose", p).alias(name) for name, p in DEFAULT_PERCENTILES.items()],
    )


def glucose_range_histogram(study: Study) -> DataFrame:
    """Per subject, count and share of readings in each right-closed range bin (empty bins as 0)."""
    bins = [(RANGE_BIN_EDGES[i], RANGE_BIN_EDGES[i + 1]) for i in range(len(RANGE_BIN_EDGES) - 1)]
    g = F.col("glucose")
    lo = F.lit(None).cast("int")
    for a, b in reversed(bins):
        lo = F.when((g > a) & (g <= b), F.lit(a)).otherwise(lo)
    counted = study.readings.withColumn("lo", lo).where(F.col("lo").isNotNull()).groupBy("subject_id", "lo").agg(
        F.count(F.lit(1)).alias("n")
    )
    subjects = study.glucose.select("subject_id").distinct()
    edges = F.array(*[F.struct(F.lit(a).alias("lo"), F.lit(b).alias("hi")) for a, b in bins])
    grid = subjects.select("subject_id", F.explode(edges).alias("_bin")).select("subject_id", "_bin.lo", "_bin.hi")
    d = grid.join(counted, ["subject_id", "lo"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    total = F.sum("n").over(Window.partitionBy("subject_id"))
    return d.withColumn("share", F.try_divide(F.col("n").cast("double"), total)).select(
        "subject_id", "lo", "hi", "n", "share"
    )


def series_summary(study: Study) -> DataFrame:
    """Span, count, mean, min, max, range and midrange per subject and signal."""
    parts = [study.glucose.select("subject_id", "ts", F.col("glucose").alias("value")).withColumn("metric", F.lit("glucose"))]
    for name in ("hr", "eda", "temp", "ibi", "acc"):
        parts.append(study.sensor(name).withColumn("metric", F.lit(name)))
    d = parts[0]
    for p in parts[1:]:
        d = d.unionByName(p)
    s = d.groupBy("subject_id", "metric").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return s.select(
        "subject_id", "metric", "first_ts", "last_ts", "n", "mean", "min", "max",
        (F.col("max") - F.col("min")).alias("range"),
        ((F.col("max") + F.col("min")) / 2).alias("midrange"),
    )


def demographic_value_counts(study: Study) -> DataFrame:
    r = study.roster
    gender = r.where(F.col("gender").isNotNull()).groupBy(F.col("gender").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("attribute", F.lit("gender"))
    hba1c = r.where(F.col("hba1c").isNotNull()).groupBy(
        F.format_string("%.1f", F.col("hba1c")).alias("value")
    ).agg(F.count(F.lit(1)).alias("n")).withColumn("attribute", F.lit("hba1c"))
    return gender.unionByName(hba1c).select("attribute", "value", "n")


def sensor_wear_coverage(study: Study) -> DataFrame:
    """Samples, distinct minutes and time span per subject, day and wrist signal."""
    parts = []
    for name in ("acc", "eda", "temp", "ibi", "hr"):
        if name == "acc":
            src = study.raw.wrist_acc.select("subject_id", F.col("datetime").alias("ts")).dropDuplicates(
                ["subject_id", "ts"]
            )
        elif name == "hr":
            src = study.hr.select("subject_id", "ts")
        else:
            src = study.sensor(name).select("subject_id", "ts")
        parts.append(src.withColumn("metric", F.lit(name)))
    d = parts[0]
    for p in parts[1:]:
        d = d.unionByName(p)
    d = d.where(F.col("ts").isNotNull())
    return d.groupBy("subject_id", F.to_date("ts").alias("date"), "metric").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct(F.floor(to_micros("ts") / F.lit(60_000_000))).alias("minutes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


APPROX_QUANTILES = (0.05, 0.5, 0.95)
APPROX_ACCURACY = 10_000


def approx_sensor_quantiles(study: Study) -> DataFrame:
    """Approximate quantiles per subject and signal from a mergeable sketch (one pass, no sort)."""
    acc = study.acc.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()).select(
        "subject_id", "ts", magnitude(F.col("x"), F.col("y"), F.col("z")).alias("value")
    )
    parts = [
        study.sensor("hr").withColumn("metric", F.lit("hr")),
        study.eda.withColumn("metric", F.lit("eda")),
        study.temp.withColumn("metric", F.lit("temp")),
        acc.withColumn("metric", F.lit("acc_raw")),
    ]
    d = parts[0]
    for p in parts[1:]:
        d = d.unionByName(p)
    d = d.where(F.col("value").isNotNull())
    q = d.groupBy("subject_id", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(APPROX_QUANTILES), APPROX_ACCURACY).alias("_q"),
    )
    ps = F.array(*[F.lit(p) for p in APPROX_QUANTILES])
    z = q.select("subject_id", "metric", "n", F.arrays_zip(ps.alias("p"), F.col("_q").alias("value")).alias("_z"))
    e = z.select("subject_id", "metric", "n", F.explode("_z").alias("_e"))
    return e.select("subject_id", "metric", F.col("_e.p").alias("p"), "n", F.col("_e.value").alias("value"))


def glucose_time_slice(study: Study, start: str = "2024-02-01", end: str = "2024-02-03") -> DataFrame:
    """Readings in a closed range; a date-only end covers that whole day."""
    lo = _bound(start, is_end=False)
    hi = _bound(end, is_end=True)
    g = study.glucose
    cond = F.col("ts") >= lo
    cond = cond & ((F.col("ts") < hi) if len(end.strip()) == 10 else (F.col("ts") <= hi))
    return g.where(cond).select("subject_id", "ts", "glucose")


def _bound(text: str, is_end: bool):
    t = text.strip()
    if len(t) == 10:
        day = F.to_timestamp_ntz(F.lit(t), F.lit("yyyy-MM-dd"))
        return F.timestamp_add("DAY", F.lit(1), day) if is_end else day
    return F.to_timestamp_ntz(F.lit(t.replace("T", " ")), F.lit("yyyy-MM-dd HH:mm:ss"))


def first_readings(study: Study, n: int = 12) -> DataFrame:
    """The ``n`` earliest readings per subject with their position."""
    w = Window.partitionBy("subject_id").orderBy("ts")
    return (
        study.glucose.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("subject_id", "position", "ts", "glucose")
    )


def glucose_rate_of_change(study: Study) -> DataFrame:
    """Row-to-row differences per subject in time order; gaps are ignored.

    A subject's glucose series is one reading per five minutes, about 105,000
    rows a year, so a window over one subject's readings stays small.
    """
    w = Window.partitionBy("subject_id").orderBy("ts")
    g = F.col("glucose")
    d2 = g - F.lag("glucose", 2).over(w)
    return study.glucose.select(
        "subject_id", "ts", "glucose", (g - F.lag("glucose", 1).over(w)).alias("diff1"), d2.alias("diff2"),
        (d2 / 2).alias("slope2"),
    )


def glucose_calendar_features(study: Study) -> DataFrame:
    cal = calendar_columns("ts")
    return study.glucose.select("subject_id", "ts", "glucose", *[c.alias(k) for k, c in cal.items()])


def time_cutoff_split(study: Study, cutoff: str = "2024-02-15 00:00:00") -> DataFrame:
    c = F.to_timestamp_ntz(F.lit(cutoff), F.lit("yyyy-MM-dd HH:mm:ss"))
    return study.glucose.select(
        "subject_id", "ts", "glucose", F.when(F.col("ts") < c, F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


def _job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(Study(spark, data_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


glucose_percentiles_job = _job(glucose_percentiles)
glucose_range_histogram_job = _job(glucose_range_histogram)
series_summary_job = _job(series_summary)
demographic_value_counts_job = _job(demographic_value_counts)
sensor_wear_coverage_job = _job(sensor_wear_coverage)
approx_sensor_quantiles_job = _job(approx_sensor_quantiles)
glucose_time_slice_job = _job(glucose_time_slice)
first_readings_per_subject_job = _job(first_readings)
glucose_rate_of_change_job = _job(glucose_rate_of_change)
glucose_calendar_features_job = _job(glucose_calendar_features)
time_cutoff_split_job = _job(time_cutoff_split)


# Reference SQL (DuckDB, over the raw tables as views of the same names).

GLUCOSE_PERCENTILES_SQL = f"""
WITH {CLEAN_GLUCOSE_CTE}
SELECT subject_id, count(glucose) AS n, quantile_cont(glucose, 0.05) AS p5, quantile_cont(glucose, 0.80) AS p80,
  quantile_cont(glucose, 0.95) AS p95
FROM clean_glucose WHERE glucose IS NOT NULL GROUP BY subject_id"""

GLUCOSE_RANGE_HISTOGRAM_SQL = f"""
WITH {CLEAN_GLUCOSE_CTE},
bins AS (SELECT CAST(lo AS INTEGER) AS lo, CAST(hi AS INTEGER) AS hi FROM (VALUES
  {", ".join(f"({a}, {b})" for a, b in zip(RANGE_BIN_EDGES[:-1], RANGE_BIN_EDGES[1:]))}) v(lo, hi)),
subj AS (SELECT DISTINCT subject_id FROM clean_glucose),
counts AS (
  SELECT g.subject_id, b.lo, count(*) AS n FROM clean_glucose g JOIN bins b ON g.glucose > b.lo AND g.glucose <= b.hi
  GROUP BY 1, 2
),
grid AS (
  SELECT s.subject_id, b.lo, b.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM subj s CROSS JOIN bins b LEFT JOIN counts c ON c.subject_id = s.subject_id AND c.lo = b.lo
)
SELECT subject_id, lo, hi, n,
  CASE WHEN sum(n) OVER (PARTITION BY subject_id) > 0 THEN n / sum(n) OVER (PARTITION BY subject_id) END AS share
FROM grid"""

DEMOGRAPHIC_VALUE_COUNTS_SQL = f"""
WITH roster AS ({SUBJECT_ROSTER_SQL})
SELECT 'gender' AS attribute, gender AS value, count(*) AS n FROM roster WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'hba1c', printf('%.1f', hba1c), count(*) FROM roster WHERE hba1c IS NOT NULL GROUP BY printf('%.1f', hba1c)"""

GLUCOSE_TIME_SLICE_SQL = f"""
WITH {CLEAN_GLUCOSE_CTE}
SELECT subject_id, ts, glucose FROM clean_glucose
WHERE ts >= TIMESTAMP '2024-02-01 00:00:00' AND ts < TIMESTAMP '2024-02-04 00:00:00'"""

FIRST_READINGS_SQL = f"""
WITH {CLEAN_GLUCOSE_CTE}
SELECT subject_id, position, ts, glucose FROM (
  SELECT subject_id, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY ts) AS INTEGER) AS position, ts, glucose
  FROM clean_glucose) WHERE position <= 12"""

GLUCOSE_RATE_OF_CHANGE_SQL = f"""
WITH {CLEAN_GLUCOSE_CTE}
SELECT subject_id, ts, glucose,
  glucose - lag(glucose, 1) OVER w AS diff1,
  glucose - lag(glucose, 2) OVER w AS diff2,
  (glucose - lag(glucose, 2) OVER w) / 2 AS slope2
FROM clean_glucose WINDOW w AS (PARTITION BY subject_id ORDER BY ts)"""

GLUCOSE_CALENDAR_FEATURES_SQL = f"""
WITH {CLEAN_GLUCOSE_CTE}
SELECT subject_id, ts, glucose, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek,
  CAST(quarter(ts) AS INTEGER) AS quarter, CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
  CAST(dayofyear(ts) AS INTEGER) AS dayofyear
FROM clean_glucose"""

TIME_CUTOFF_SPLIT_SQL = f"""
WITH {CLEAN_GLUCOSE_CTE}
SELECT subject_id, ts, glucose, CASE WHEN ts < TIMESTAMP '2024-02-15 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM clean_glucose"""


WEAR_GAP_SECONDS = 60
_GAP_BLOCK_MICROS = 3_600 * 1_000_000


def sensor_gap_report(study: Study, min_gap_seconds: int = WEAR_GAP_SECONDS) -> DataFrame:
    """Per subject and wrist signal, every gap between consecutive samples longer than ``min_gap_seconds``."""
    sources = {
        "acc": study.raw.wrist_acc.select("subject_id", F.col("datetime").alias("ts")),
        "eda": study.raw.wrist_eda.select("subject_id", F.col("datetime").alias("ts")),
        "temp": study.raw.wrist_temp.select("subject_id", F.col("datetime").alias("ts")),
        "ibi": study.raw.wrist_ibi.select("subject_id", F.col("datetime").alias("ts")),
        "hr": study.hr.select("subject_id", "ts"),
    }
    out = None
    for name, src in sources.items():
        times = src.select("subject_id", to_micros("ts").alias("_us"))  # a repeated time is a gap of 0
        g = gaps(times, ["subject_id"], "_us", _GAP_BLOCK_MICROS, min_gap_seconds * 1_000_000)
        part = g.select(
            "subject_id",
            F.lit(name).alias("metric"),
            from_micros("gap_start").alias("gap_start"),
            from_micros("gap_end").alias("gap_end"),
            ((F.col("gap_end") - F.col("gap_start")) / 1_000_000).alias("gap_s"),
        )
        out = part if out is None else out.unionByName(part)
    return out


sensor_gap_report_job = _job(sensor_gap_report)

SENSOR_GAP_REPORT_SQL = f"""
WITH hr AS ({HR_SERIES_SQL}),
t AS (
  SELECT DISTINCT subject_id, 'acc' AS metric, datetime AS ts FROM wrist_acc WHERE datetime IS NOT NULL
  UNION ALL SELECT DISTINCT subject_id, 'eda', datetime FROM wrist_eda WHERE datetime IS NOT NULL
  UNION ALL SELECT DISTINCT subject_id, 'temp', datetime FROM wrist_temp WHERE datetime IS NOT NULL
  UNION ALL SELECT DISTINCT subject_id, 'ibi', datetime FROM wrist_ibi WHERE datetime IS NOT NULL
  UNION ALL SELECT DISTINCT subject_id, 'hr', ts FROM hr WHERE ts IS NOT NULL
),
l AS (SELECT subject_id, metric, lag(ts) OVER (PARTITION BY subject_id, metric ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT subject_id, metric, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS gap_s
FROM l WHERE epoch_us(gap_end) - epoch_us(gap_start) > {WEAR_GAP_SECONDS} * 1000000"""
