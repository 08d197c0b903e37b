"""Ingest jobs: raw study tables to clean, typed, partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.functions.time import parse_iso, parse_short_us
from glycoflow.plans.study import Study
from glycoflow.sources.cgm import PREAMBLE_ROWS, export_report
from glycoflow.sources.food import lookup_mismatches, quarantine_problems
from glycoflow.sources.tables import RAW_TABLES, Tables
from glycoflow.sources.wrist import slow_sensors
from glycoflow.streaming.sinks import MergedTable


def write_partitioned(df: DataFrame, path: str, *partition_cols: str, fmt: str = "parquet") -> None:
    """Write a table partitioned by the given columns.

    Only the partitions present in ``df`` are replaced, so rerunning an ingest
    after a stop rewrites its partitions instead of appending duplicate rows.
    """
    (
        df.hint("rebalance", *partition_cols)  # a large partition is split over several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def ingest_cgm_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).glucose


def cgm_export_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: export lines skipped as preamble, non-readings and unparsable times."""
    return export_report(Tables(spark, data_dir).cgm_export)


def ingest_acc_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).acc


def ingest_hr_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).hr


def ingest_slow_sensors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return slow_sensors(t.wrist_eda, t.wrist_temp, t.wrist_ibi)


def clean_food_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).items


def gi_lookup_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lookup_mismatches(t.food_log, t.gi_lookup)


def food_log_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return quarantine_problems(s.raw.food_log, s.items)


def accepted_food_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean diary items without any of the problems that put a row in quarantine."""
    s = Study(spark, data_dir)
    return s.items.join(quarantine_problems(s.raw.food_log, s.items), ["subject_id", "row_no"], "left_anti")


def subject_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).roster


# Raw tables whose rows carry a time, with how a time is read and when it is bad.
def _audit_sources(t: Tables) -> list[DataFrame]:
    cgm = t.cgm_export
    cgm_ts = parse_iso(F.col("ts_text"), sep="T")
    food_ts = parse_iso(F.col("time_begin"), sep=" ")
    hr_ts = F.coalesce(parse_iso(F.col("datetime"), sep=" "), parse_short_us(F.col("datetime")))
    parts = [
        cgm.select(
            "subject_id",
            F.lit("cgm_export").alias("source"),
            cgm_ts.alias("_ts"),
            ((F.col("row_no") > PREAMBLE_ROWS) & cgm_ts.isNull()).alias("_bad"),
        ),
        t.food_log.select("subject_id", F.lit("food_log").alias("source"), food_ts.alias("_ts"),
                          food_ts.isNull().alias("_bad")),
        t.gi_lookup.select("subject_id", F.lit("gi_lookup").alias("source"), food_ts.alias("_ts"),
                           food_ts.isNull().alias("_bad")),
        t.wrist_hr.select("subject_id", F.lit("wrist_hr").alias("source"), hr_ts.alias("_ts"),
                          hr_ts.isNull().alias("_bad")),
    ]
    for name in ("wrist_acc", "wrist_eda", "wrist_temp", "wrist_ibi"):
        parts.append(
            t.__getattr__(name).select(
                "subject_id", F.lit(name).alias("source"), F.col("datetime").alias("_ts"),
                F.col("datetime").isNull().alias("_bad"),
            )
        )
    return parts


AUDIT_SOURCES = (
    "cgm_export", "food_log", "gi_lookup", "wrist_acc", "wrist_eda", "wrist_temp", "wrist_hr", "wrist_ibi",
)


def load_audit(t: Tables) -> DataFrame:
    """Rows, unreadable rows and time span per subject and source; absent sources report 0 rows."""
    parts = _audit_sources(t)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    stats = rows.groupBy("subject_id", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_bad")).alias("bad_rows"),
        F.min("_ts").alias("first_ts"),
        F.max("_ts").alias("last_ts"),
    )
    ids = t.subjects.select("subject_id").unionByName(stats.select("subject_id")).distinct()
    grid = ids.withColumn("source", F.explode(F.array(*[F.lit(s) for s in AUDIT_SOURCES])))
    out = grid.join(stats, ["subject_id", "source"], "left")
    return out.select(
        "subject_id",
        "source",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows"),
        "first_ts",
        "last_ts",
    )


def load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_audit(Tables(spark, data_dir))


def null_profile(t: Tables, tables=RAW_TABLES) -> DataFrame:
    """Rows and non-null counts of every column of every raw table, one aggregation pass per table."""
    out = None
    for name in tables:
        df = t.__getattr__(name)
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', _c{i}" for i, c in enumerate(cols))
        long = counts.selectExpr(
            f"'{name}' AS table_name", "_rows AS rows", f"stack({len(cols)}, {stack}) AS (column_name, non_null)"
        )
        out = long if out is None else out.unionByName(long)
    return out.select(
        "table_name",
        "column_name",
        F.col("rows").cast("long").alias("rows"),
        F.col("non_null").cast("long").alias("non_null"),
        F.when(F.col("rows") > 0, 1 - F.col("non_null") / F.col("rows")).alias("null_share"),
    )


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(Tables(spark, data_dir))


# Merging later export batches into the clean glucose table.

UPSERT_FIRST_BATCH_MAX_ROW = 1000


def latest_readings(rows: DataFrame) -> DataFrame:
    """One row per ``(subject_id, ts)``: the glucose of the newest batch ``b`` and the batch that brought it.

    A batch that repeats the value before it changes nothing, so ``source_batch``
    stays; null differs from a number.
    """
    states = F.array_sort(F.collect_list(F.struct("b", "glucose", "source_batch")))
    newest = F.aggregate("_states", F.col("_states")[0], lambda kept, new: F.when(kept["glucose"].eqNullSafe(new["glucose"]), kept).otherwise(new))
    merged = rows.groupBy("subject_id", "ts").agg(states.alias("_states")).withColumn("_newest", newest)
    return merged.select("subject_id", "ts", "_newest.glucose", "_newest.source_batch")


class GlucoseTable:
    """A clean glucose table into which later batches are merged.

    A merge writes the batch's own rows and touches no others. Batches count in the
    order of their numbers, and merging one again replaces it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = MergedTable(path, "subject_id long, ts timestamp_ntz, glucose double, source_batch int", latest_readings)

    def current(self) -> DataFrame:
        return self.table.current(self.spark)

    def merge(self, readings: DataFrame, batch_no: int) -> None:
        self.table.merge(readings.select("subject_id", "ts", "glucose", F.lit(batch_no).cast("int").alias("source_batch")), batch_no)

    def create(self, readings: DataFrame, batch_no: int = 1) -> None:
        self.merge(readings, batch_no)


def upsert_glucose_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the clean table from the first export lines, merge the later lines twice, return the result."""
    from glycoflow.session import new_work_dir
    from glycoflow.sources.cgm import clean_glucose

    export = Tables(spark, data_dir).cgm_export
    first = clean_glucose(export.where(F.col("row_no") <= UPSERT_FIRST_BATCH_MAX_ROW))
    later = clean_glucose(export.where(F.col("row_no") > UPSERT_FIRST_BATCH_MAX_ROW))
    table = GlucoseTable(spark, f"{new_work_dir(spark, 'glucose-upsert')}/table")
    table.create(first, 1)
    table.merge(later, 2)
    once = table.current().persist()
    table.merge(later, 2)
    again = table.current()
    if once.exceptAll(again).count() or again.exceptAll(once).count():
        raise ValueError("repeating the merge changed the glucose table")
    once.unpersist()
    return again.select("subject_id", "ts", "glucose", "source_batch")


# Reference SQL (DuckDB, over the raw tables as views of the same names),
# used by the tests to check the jobs above.

ISO_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
SPACE_ISO_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

CLEAN_GLUCOSE_CTE = f"""
clean_glucose AS (
  SELECT subject_id, ts, arg_min_null(glucose, row_no) AS glucose
  FROM (
    SELECT subject_id, row_no,
      CASE WHEN regexp_full_match(ts_text, '{ISO_RE}') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S') END AS ts,
      CASE WHEN regexp_full_match(trim(glucose_value), '{NUMBER_RE}') THEN TRY_CAST(trim(glucose_value) AS DOUBLE) END AS glucose
    FROM cgm_export
    WHERE row_no > 12 AND event_type = 'EGV'
  )
  WHERE ts IS NOT NULL
  GROUP BY subject_id, ts
)"""

CLEAN_GLUCOSE_SQL = f"WITH {CLEAN_GLUCOSE_CTE} SELECT subject_id, ts, glucose FROM clean_glucose"

CLEAN_FOOD_CTE = f"""
raw_food AS (
  SELECT subject_id, row_no,
    CASE WHEN regexp_full_match(time_begin, '{SPACE_ISO_RE}') THEN try_strptime(time_begin, '%Y-%m-%d %H:%M:%S') END AS tb,
    CASE WHEN regexp_full_match(date || ' ' || time_end, '{SPACE_ISO_RE}')
         THEN try_strptime(date || ' ' || time_end, '%Y-%m-%d %H:%M:%S') END AS te,
    logged_food, amount, unit, coalesce(searched_food, '') AS searched_food,
    calorie, total_carb, dietary_fiber, sugar, protein, total_fat
  FROM food_log
),
lookup_gi AS (SELECT DISTINCT subject_id, row_no, gi FROM gi_lookup),
filled_food AS (
  SELECT *, coalesce(te, CASE WHEN tb IS NOT NULL THEN min(te) OVER (PARTITION BY subject_id, tb) END) AS te_filled
  FROM raw_food
),
clean_food AS (
  SELECT f.subject_id, f.row_no,
    f.tb + to_days(coalesce(s.food_clock_offset_days, 0)) AS time_begin,
    f.te_filled + to_days(coalesce(s.food_clock_offset_days, 0)) AS time_end,
    f.logged_food, f.amount, f.unit, f.searched_food,
    f.calorie, f.total_carb, f.dietary_fiber, f.sugar, f.protein, f.total_fat,
    CAST(g.gi AS INTEGER) AS gi, f.total_carb * g.gi * 0.01 AS gl
  FROM filled_food f
  LEFT JOIN lookup_gi g ON f.subject_id = g.subject_id AND f.row_no = g.row_no
  LEFT JOIN subjects s ON f.subject_id = s.subject_id
)"""

CLEAN_FOOD_LOG_SQL = f"WITH {CLEAN_FOOD_CTE} SELECT * FROM clean_food"

SUBJECT_ROSTER_SQL = """
SELECT subject_id,
  CASE upper(trim(gender)) WHEN 'M' THEN 'MALE' WHEN 'F' THEN 'FEMALE' ELSE upper(trim(gender)) END AS gender,
  CAST(hba1c AS DOUBLE) AS hba1c, CAST(food_clock_offset_days AS INTEGER) AS food_clock_offset_days
FROM subjects"""

ACC_COUNTS_SQL = """
SELECT subject_id, datetime AS ts,
  (CAST(acc_x AS DOUBLE) * 2 * 9.81) / 127 AS x,
  (CAST(acc_y AS DOUBLE) * 2 * 9.81) / 127 AS y,
  (CAST(acc_z AS DOUBLE) * 2 * 9.81) / 127 AS z
FROM (SELECT DISTINCT * FROM wrist_acc)"""

SLOW_SENSORS_SQL = """
SELECT 'eda' AS metric, subject_id, datetime AS ts, eda AS value FROM (SELECT DISTINCT subject_id, datetime, eda FROM wrist_eda)
UNION ALL
SELECT 'temp', subject_id, datetime, temp FROM (SELECT DISTINCT subject_id, datetime, temp FROM wrist_temp)
UNION ALL
SELECT 'ibi', subject_id, datetime, ibi FROM (SELECT DISTINCT subject_id, datetime, ibi FROM wrist_ibi)"""

LOOKUP_MISMATCHES_SQL = """
WITH f AS (SELECT DISTINCT subject_id, row_no, time_begin FROM food_log),
     l AS (SELECT DISTINCT subject_id, row_no, time_begin FROM gi_lookup)
SELECT coalesce(f.subject_id, l.subject_id) AS subject_id, coalesce(f.row_no, l.row_no) AS row_no,
  CASE WHEN l.row_no IS NULL THEN 'no_lookup' WHEN f.row_no IS NULL THEN 'no_food' ELSE 'time_differs' END AS problem,
  f.time_begin AS food_time_begin, l.time_begin AS lookup_time_begin
FROM f FULL OUTER JOIN l ON f.subject_id = l.subject_id AND f.row_no = l.row_no
WHERE l.row_no IS NULL OR f.row_no IS NULL OR trim(f.time_begin) IS DISTINCT FROM trim(l.time_begin)"""

FOOD_QUARANTINE_SQL = f"""
WITH {CLEAN_FOOD_CTE},
checks AS (
  SELECT r.subject_id, r.row_no,
    list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(r.time_begin, '{SPACE_ISO_RE}')
                             AND try_strptime(r.time_begin, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
           THEN 'bad_time_begin' END,
      CASE WHEN c.total_carb > 400 THEN 'carb_over_400' END,
      CASE WHEN c.total_fat > 200 THEN 'fat_over_200' END,
      CASE WHEN c.gi IS NULL THEN 'no_gi' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM (SELECT DISTINCT subject_id, row_no, time_begin FROM food_log) r
  LEFT JOIN (SELECT DISTINCT subject_id, row_no, total_carb, total_fat, gi FROM clean_food) c
    ON r.subject_id = c.subject_id AND r.row_no = c.row_no
)
SELECT subject_id, row_no, problems FROM checks WHERE len(problems) > 0"""

LOAD_AUDIT_SQL = f"""
WITH rows_ AS (
  SELECT subject_id, 'cgm_export' AS source,
    CASE WHEN regexp_full_match(ts_text, '{ISO_RE}') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S') END AS ts,
    row_no > 12 AND (CASE WHEN regexp_full_match(ts_text, '{ISO_RE}') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S') END) IS NULL AS bad
  FROM cgm_export
  UNION ALL
  SELECT subject_id, 'food_log', t, t IS NULL FROM (
    SELECT subject_id, CASE WHEN regexp_full_match(time_begin, '{SPACE_ISO_RE}') THEN try_strptime(time_begin, '%Y-%m-%d %H:%M:%S') END AS t FROM food_log)
  UNION ALL
  SELECT subject_id, 'gi_lookup', t, t IS NULL FROM (
    SELECT subject_id, CASE WHEN regexp_full_match(time_begin, '{SPACE_ISO_RE}') THEN try_strptime(time_begin, '%Y-%m-%d %H:%M:%S') END AS t FROM gi_lookup)
  UNION ALL
  SELECT subject_id, 'wrist_hr', t, t IS NULL FROM (
    SELECT subject_id, coalesce(
      CASE WHEN regexp_full_match(datetime, '{SPACE_ISO_RE}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(datetime, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}} \\d{{1,2}}:\\d{{2}}') THEN try_strptime(datetime, '%m/%d/%y %H:%M') END
    ) AS t FROM wrist_hr)
  UNION ALL SELECT subject_id, 'wrist_acc', datetime, datetime IS NULL FROM wrist_acc
  UNION ALL SELECT subject_id, 'wrist_eda', datetime, datetime IS NULL FROM wrist_eda
  UNION ALL SELECT subject_id, 'wrist_temp', datetime, datetime IS NULL FROM wrist_temp
  UNION ALL SELECT subject_id, 'wrist_ibi', datetime, datetime IS NULL FROM wrist_ibi
),
stats AS (
  SELECT subject_id, source, count(*) AS rows, count_if(bad) AS bad_rows, min(ts) AS first_ts, max(ts) AS last_ts
  FROM rows_ GROUP BY subject_id, source
),
ids AS (SELECT subject_id FROM subjects UNION SELECT subject_id FROM stats),
sources AS (SELECT * FROM (VALUES ('cgm_export'), ('food_log'), ('gi_lookup'), ('wrist_acc'), ('wrist_eda'),
                                 ('wrist_temp'), ('wrist_hr'), ('wrist_ibi')) v(source))
SELECT i.subject_id, s.source, CAST(coalesce(st.rows, 0) AS BIGINT) AS rows, CAST(coalesce(st.bad_rows, 0) AS BIGINT) AS bad_rows,
  st.first_ts, st.last_ts
FROM ids i CROSS JOIN sources s LEFT JOIN stats st ON st.subject_id = i.subject_id AND st.source = s.source"""

# Stored column names of the raw tables, for the null profile's reference SQL.
RAW_COLUMNS = {
    "subjects": ["subject_id", "gender", "hba1c", "food_clock_offset_days"],
    "cgm_export": ["subject_id", "row_no", "ts_text", "event_type", "event_subtype", "patient_info", "device_info",
                   "source_device_id", "glucose_value", "transmitter_time", "transmitter_id"],
    "food_log": ["subject_id", "row_no", "date", "time", "time_of_day", "time_begin", "time_end", "logged_food", "amount",
                 "unit", "searched_food", "calorie", "total_carb", "dietary_fiber", "sugar", "protein", "total_fat"],
    "gi_lookup": ["subject_id", "row_no", "time_begin", "gi_food", "gi"],
    "gi_catalog": ["catalog_row", "food_name", "gi", "serving_size", "carb_serving", "gl"],
    "gi_pages": ["page_id", "url", "fetched_at", "status", "html"],
    "wrist_acc": ["subject_id", "datetime", "acc_x", "acc_y", "acc_z"],
    "wrist_eda": ["subject_id", "datetime", "eda"],
    "wrist_temp": ["subject_id", "datetime", "temp"],
    "wrist_hr": ["subject_id", "row_no", "datetime", "hr"],
    "wrist_ibi": ["subject_id", "datetime", "ibi"],
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null, "
    f"CASE WHEN count(*) > 0 THEN 1 - count({c}) / count(*) END AS null_share FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for c in cols
)

UPSERT_GLUCOSE_SQL = f"""
WITH first_lines AS (SELECT * FROM cgm_export WHERE row_no <= 1000),
later_lines AS (SELECT * FROM cgm_export WHERE row_no > 1000),
{CLEAN_GLUCOSE_CTE.replace('clean_glucose AS', 'b1 AS', 1).replace('FROM cgm_export', 'FROM first_lines')},
{CLEAN_GLUCOSE_CTE.replace('clean_glucose AS', 'b2 AS', 1).replace('FROM cgm_export', 'FROM later_lines')}
SELECT coalesce(b2.subject_id, b1.subject_id) AS subject_id, coalesce(b2.ts, b1.ts) AS ts,
  CASE WHEN b2.ts IS NOT NULL AND (b1.ts IS NULL OR b1.glucose IS DISTINCT FROM b2.glucose) THEN b2.glucose ELSE b1.glucose END AS glucose,
  CAST(CASE WHEN b2.ts IS NOT NULL AND (b1.ts IS NULL OR b1.glucose IS DISTINCT FROM b2.glucose) THEN 2 ELSE 1 END AS INTEGER) AS source_batch
FROM b1 FULL OUTER JOIN b2 ON b1.subject_id = b2.subject_id AND b1.ts = b2.ts"""

HR_SERIES_SQL = f"""
WITH h AS (
  SELECT subject_id, row_no, CAST(hr AS DOUBLE) AS hr,
    CASE WHEN regexp_full_match(datetime, '{SPACE_ISO_RE}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS iso_ts,
    CASE WHEN regexp_full_match(datetime, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}} \\d{{1,2}}:\\d{{2}}')
         THEN try_strptime(datetime, '%m/%d/%y %H:%M') END AS m
  FROM wrist_hr
),
layout AS (SELECT subject_id, bool_and(iso_ts IS NOT NULL) AS iso FROM h GROUP BY subject_id),
iso AS (SELECT h.subject_id, h.row_no, h.iso_ts AS ts, h.hr FROM h JOIN layout l USING (subject_id) WHERE l.iso),
lines AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.subject_id ORDER BY h.row_no) AS line
  FROM h JOIN layout l USING (subject_id) WHERE NOT l.iso
),
marked AS (
  SELECT *, CASE WHEN m IS NOT NULL THEN line - row_number() OVER (PARTITION BY subject_id, m ORDER BY line) END AS run
  FROM lines
),
runs AS (
  SELECT subject_id, m, run, min(line) AS start, count(*) AS k FROM marked WHERE m IS NOT NULL GROUP BY 1, 2, 3
),
runs2 AS (SELECT *, lead(m) OVER (PARTITION BY subject_id ORDER BY start) AS m2 FROM runs),
timed AS (
  SELECT a.subject_id, a.row_no, a.line, a.hr,
    CASE WHEN r.m2 IS NULL THEN a.m
         ELSE make_timestamp(epoch_us(a.m) + ((a.line - r.start) * (epoch_us(r.m2) - epoch_us(a.m))) // r.k) END AS ts
  FROM marked a LEFT JOIN runs2 r ON r.subject_id = a.subject_id AND r.m = a.m AND r.run = a.run
),
nb AS (
  SELECT *,
    last_value(CASE WHEN hr IS NOT NULL THEN line END IGNORE NULLS) OVER b AS pp,
    last_value(hr IGNORE NULLS) OVER b AS pv,
    first_value(CASE WHEN hr IS NOT NULL THEN line END IGNORE NULLS) OVER f AS np,
    first_value(hr IGNORE NULLS) OVER f AS nv
  FROM timed
  WINDOW b AS (PARTITION BY subject_id ORDER BY line ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         f AS (PARTITION BY subject_id ORDER BY line ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT subject_id, row_no, ts,
  CASE WHEN hr IS NOT NULL THEN hr WHEN pp IS NULL THEN NULL WHEN np IS NULL THEN pv
       ELSE pv + (nv - pv) * ((line - pp) / (np - pp)) END AS hr
FROM nb
UNION ALL
SELECT subject_id, row_no, ts, hr FROM iso"""
