"""Food diaries: raw layouts, cleaning, glycemic index attachment and clock fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glycoflow.functions.time import add_days, combine_date_clock, parse_iso
from glycoflow.operators.sequence import number_rows

NUTRIENTS = ("calorie", "total_carb", "dietary_fiber", "sugar", "protein", "total_fat")

# Columns of the unified raw diary, in order.
FOOD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("time_begin", T.StringType()),
        T.StructField("time_end", T.StringType()),
        T.StructField("logged_food", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("searched_food", T.StringType()),
    ]
    + [T.StructField(n, T.DoubleType()) for n in NUTRIENTS]
)

# The three diary layouts: which columns each file carries, in file order.
LAYOUTS = {
    "time": [
        "date", "time", "time_begin", "time_end", "logged_food", "amount", "unit", "searched_food",
        "calorie", "total_carb", "dietary_fiber", "sugar", "protein", "total_fat",
    ],
    "time_of_day": [
        "date", "time_of_day", "time_begin", "time_end", "logged_food", "amount", "unit", "searched_food",
        "calorie", "total_carb", "dietary_fiber", "sugar", "protein", "total_fat",
    ],
    "short": [
        "date", "time", "time_begin", "logged_food", "amount", "unit", "searched_food",
        "calorie", "total_carb", "sugar", "protein",
    ],
}


# A diary file sits in a folder named by its subject: .../<id>/<file>.csv or .../subject_id=<id>/<file>.csv
DIARY_SUBJECT_PATTERN = r"/(?:subject_id=)?(\d+)/[^/]+$"


def read_food_csv(spark: SparkSession, path: str, layout: str, header: bool = True) -> DataFrame:
    """Read diary CSV files of one layout into the unified schema.

    ``path`` is a glob of files whose folder names the subject. ``row_no`` is the
    line number after the header (every line, when the file has no header),
    numbered per file split and offset by the splits before it. Absent columns of
    the layout become null; text is not trimmed.
    """
    cols = LAYOUTS[layout]
    fields = {f.name: f for f in FOOD_LOG_SCHEMA.fields}
    schema = T.StructType([fields[c] for c in cols])
    df = spark.read.schema(schema).csv(
        path,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    file_path = F.col("_metadata.file_path")
    df = (
        df.withColumn("subject_id", F.regexp_extract(file_path, DIARY_SUBJECT_PATTERN, 1).cast("long"))
        .withColumn("_file", file_path)
        .withColumn("_split", F.col("_metadata.file_block_start"))
        .withColumn("_order", F.monotonically_increasing_id())
    )
    df = number_rows(df, ["_file"], "_split", 1, pos_col="row_no", tie_cols=["_order"])
    return unify_layouts(df.drop("_file", "_split", "_order"))


def unify_layouts(*frames: DataFrame) -> DataFrame:
    """Union diary frames of different layouts by name into the unified schema."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    missing = [f for f in FOOD_LOG_SCHEMA.fields if f.name not in out.columns]
    for f in missing:
        out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in FOOD_LOG_SCHEMA.fields])


def lookup_by_item(gi_lookup: DataFrame) -> DataFrame:
    """The row-aligned GI lookup, one row per (subject_id, row_no)."""
    return gi_lookup.dropDuplicates(["subject_id", "row_no"])


def clean_food_log(food_log: DataFrame, gi_lookup: DataFrame, subjects: DataFrame) -> DataFrame:
    """One clean row per diary row.

    Times are parsed strictly; a null end takes the earliest end of its meal
    (rows sharing ``time_begin``); the GI attaches by line position, before the
    clock fix; ``gl = total_carb * gi * 0.01``; both times then move by the
    subject's clock offset in days.
    """
    begin = parse_iso(F.col("time_begin"), sep=" ")
    end = combine_date_clock(F.col("date"), F.col("time_end"))
    items = food_log.select(
        "subject_id",
        "row_no",
        begin.alias("time_begin"),
        end.alias("time_end"),
        "logged_food",
        "amount",
        "unit",
        F.coalesce(F.col("searched_food"), F.lit("")).alias("searched_food"),
        *[F.col(n).cast("double").alias(n) for n in NUTRIENTS],
    )
    meal = Window.partitionBy("subject_id", "time_begin")
    meal_end = F.when(F.col("time_begin").isNotNull(), F.min("time_end").over(meal))
    items = items.withColumn("time_end", F.coalesce(F.col("time_end"), meal_end))
    gi = lookup_by_item(gi_lookup).select("subject_id", "row_no", F.col("gi").cast("int").alias("gi"))
    items = items.join(gi, ["subject_id", "row_no"], "left")
    items = items.withColumn("gl", F.col("total_carb") * F.col("gi") * F.lit(0.01))
    offsets = subjects.select("subject_id", F.col("food_clock_offset_days").cast("int").alias("_off"))
    items = items.join(offsets, "subject_id", "left").withColumn("_off", F.coalesce(F.col("_off"), F.lit(0)))
    items = items.withColumn("time_begin", add_days("time_begin", "_off")).withColumn(
        "time_end", add_days("time_end", "_off")
    )
    return items.select(
        "subject_id", "row_no", "time_begin", "time_end", "logged_food", "amount", "unit", "searched_food",
        *NUTRIENTS, "gi", "gl",
    )


def lookup_mismatches(food_log: DataFrame, gi_lookup: DataFrame) -> DataFrame:
    """Keys where the row-aligned GI lookup and the diary disagree.

    ``no_lookup``: only the diary has the key; ``no_food``: only the lookup has
    it; ``time_differs``: both have it but the trimmed start strings differ.
    """
    food = food_log.select("subject_id", "row_no", F.col("time_begin").alias("food_time_begin")).dropDuplicates(
        ["subject_id", "row_no"]
    )
    look = lookup_by_item(gi_lookup).select("subject_id", "row_no", F.col("time_begin").alias("lookup_time_begin"))
    j = food.withColumn("_f", F.lit(True)).join(look.withColumn("_l", F.lit(True)), ["subject_id", "row_no"], "full")
    problem = (
        F.when(F.col("_l").isNull(), F.lit("no_lookup"))
        .when(F.col("_f").isNull(), F.lit("no_food"))
        .when(
            ~F.trim(F.col("food_time_begin")).eqNullSafe(F.trim(F.col("lookup_time_begin"))),
            F.lit("time_differs"),
        )
    )
    return (
        j.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("subject_id", "row_no", "problem", "food_time_begin", "lookup_time_begin")
    )


# Plausibility limits for logged nutrients.
MAX_TOTAL_CARB = 400.0
MAX_TOTAL_FAT = 200.0


def quarantine_problems(food_log: DataFrame, clean: DataFrame) -> DataFrame:
    """Every diary row with at least one problem and the list of its problems, in a fixed order."""
    raw = food_log.select(
        "subject_id", "row_no", parse_iso(F.col("time_begin"), sep=" ").isNull().alias("_bad_time")
    ).dropDuplicates(["subject_id", "row_no"])
    c = clean.select("subject_id", "row_no", "total_carb", "total_fat", "gi").dropDuplicates(["subject_id", "row_no"])
    j = raw.join(c, ["subject_id", "row_no"], "left")
    checks = [
        ("bad_time_begin", F.col("_bad_time")),
        ("carb_over_400", F.coalesce(F.col("total_carb") > MAX_TOTAL_CARB, F.lit(False))),
        ("fat_over_200", F.coalesce(F.col("total_fat") > MAX_TOTAL_FAT, F.lit(False))),
        ("no_gi", F.col("gi").isNull()),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return (
        j.select("subject_id", "row_no", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )
