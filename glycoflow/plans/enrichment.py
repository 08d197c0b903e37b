"""Giving every logged food a glycemic index (GI).

The chain: distinct searched names that still lack a catalog match, literal
token search against the catalog with token relaxation, a judge that accepts,
doubts or rejects the first hit of each token set, a strict second review of
doubtful matches, a tier for names that stay unmatched, and one GI per diary
row. The judge and the tier classifier are plain column rules by default, so
the whole chain runs as Spark jobs over distinct names; a caller may pass its
own rules as column expressions. For judges outside Spark, see ``judging``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycoflow.operators.matching import closest_hits, name_tokens, overlap_score, prefix_hits, rarest_last, token_hits
from glycoflow.plans.ingest import CLEAN_FOOD_CTE
from glycoflow.plans.study import Study
from glycoflow.session import materialize, new_work_dir
from glycoflow.sources.catalog_pages import catalog_rows
from glycoflow.sources.gi_files import MISSING, QUOTED_TEXT, read_quoted_csv

# Glycemic index tiers and the value each stands for.
TIER_VALUES = {"Low": 28, "Med": 62, "High": 85}
DEFAULT_TIER = "High"
# Default judge: word overlap of the searched name and the hit's name.
ACCEPT_SCORE = 0.5
DOUBT_SCORE = 0.25
STRICT_SCORE = 0.4
# Keyword rules for the tier of an unmatched name, checked in this order.
TIER_KEYWORDS = [
    ("High", ["sugar", "candy", "soda", "syrup", "white bread", "rice cake", "potato", "jasmine", "donut", "cookie", "cake"]),
    ("Low", ["milk", "yogurt", "egg", "chicken", "beef", "fish", "salad", "bean", "lentil", "nut", "cheese", "broccoli"]),
]
PAGE_ROW_BASE = 1_000_000_000


def tier_value(tier: Column) -> Column:
    m = F.create_map(*[x for k, v in TIER_VALUES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, tier)


def full_catalog(study: Study, include_pages: bool = False) -> DataFrame:
    """The catalog table, optionally extended by rows extracted from the stored pages."""
    cat = study.raw.gi_catalog.select("catalog_row", "food_name", F.col("gi").cast("int").alias("gi"))
    if not include_pages:
        return cat
    pages = catalog_rows(study.raw.gi_pages).select(
        (F.lit(PAGE_ROW_BASE) + F.col("page_id") * 100_000 + F.col("row_index")).cast("long").alias("catalog_row"),
        "food_name",
        "gi",
    )
    known = cat.select(F.lower(F.trim("food_name")).alias("_k"))
    pages = pages.join(known, F.lower(F.trim(pages.food_name)) == known._k, "left_anti")
    return cat.unionByName(pages)


def matched_names(study: Study) -> DataFrame:
    """Searched names with at least one row whose lookup already names a catalog food."""
    look = study.raw.gi_lookup.dropDuplicates(["subject_id", "row_no"]).select(
        "subject_id", "row_no", F.trim("gi_food").alias("_g")
    )
    rows = study.items.select("subject_id", "row_no", "searched_food").join(look, ["subject_id", "row_no"], "inner")
    return rows.where(~F.col("_g").isin(list(TIER_VALUES))).select("searched_food").distinct()


def pending_food_names(study: Study) -> DataFrame:
    names = study.items.where(F.col("searched_food") != "").groupBy("searched_food").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return names.join(matched_names(study), "searched_food", "left_anti")


def food_name_tokens(study: Study) -> DataFrame:
    names = study.items.where(F.col("searched_food") != "").select("searched_food").distinct()
    return name_tokens(names)


def catalog_token_search(study: Study) -> DataFrame:
    cat = full_catalog(study)
    hits = token_hits(food_name_tokens(study), cat, ["searched_food"])
    return hits.join(cat, "catalog_row", "inner").select("searched_food", "catalog_row", "food_name", "gi")


def closest_catalog_foods(study: Study) -> DataFrame:
    """Per searched name, the catalog foods with a GI that hold the most of its words, whichever words are missing."""
    catalog = full_catalog(study).where("gi is not null")
    hits = closest_hits(food_name_tokens(study), catalog, ["searched_food"])
    return hits.join(catalog, "catalog_row").select("searched_food", "catalog_row", "food_name", "gi", "tokens", "found")


def default_judge(name: Column, hit_name: Column) -> Column:
    """'yes', 'maybe' or 'no' for a hit, from the word overlap of the two names."""
    s = overlap_score(name, hit_name)
    return F.when(s >= ACCEPT_SCORE, F.lit("yes")).when(s >= DOUBT_SCORE, F.lit("maybe")).otherwise(F.lit("no"))


def match_with_relaxation(
    study: Study, names: DataFrame | None = None, judge=default_judge, catalog: DataFrame | None = None
) -> DataFrame:
    """Each name's outcome: 'matched', 'maybe' or 'not_found', with the deciding level and hit.

    Level ``k`` searches without the ``k`` tokens found in the fewest catalog names
    (ties: the last ones), so the food's own noun stays longest. Catalog rows
    without a GI are never matched. Only the first hit of
    a token set (lowest catalog row) is judged: 'no' abandons that token set
    and relaxes further, 'yes' or 'maybe' ends the search.
    """
    names = names if names is not None else pending_food_names(study).select("searched_food")
    tokens = name_tokens(names)
    counts = tokens.groupBy("searched_food").agg(F.max("position").alias("_n"))
    cat = (catalog if catalog is not None else full_catalog(study)).where(F.col("gi").isNotNull())
    hits = prefix_hits(rarest_last(tokens, cat, ["searched_food"]), cat, ["searched_food"]).join(counts, "searched_food")
    # A row first matches at level n - prefix and keeps matching at every later level.
    entry = hits.groupBy("searched_food", (F.col("_n") - F.col("prefix")).alias("level")).agg(
        F.min("catalog_row").alias("_row")
    )
    levels = counts.select("searched_food", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("level"))
    running = Window.partitionBy("searched_food").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    first = levels.join(entry, ["searched_food", "level"], "left").withColumn("catalog_row", F.min("_row").over(running))
    first = first.where(F.col("catalog_row").isNotNull()).select("searched_food", "level", "catalog_row")
    first = first.join(cat, "catalog_row", "inner")
    judged = first.withColumn("verdict", judge(F.col("searched_food"), F.col("food_name"))).withColumn(
        "score", overlap_score(F.col("searched_food"), F.col("food_name"))
    )
    deciding = judged.where(F.col("verdict").isin("yes", "maybe"))
    best = deciding.groupBy("searched_food").agg(
        F.min_by(F.struct("level", "catalog_row", "food_name", "gi", "verdict", "score"), F.col("level")).alias("_b")
    )
    out = names.select("searched_food").distinct().join(best, "searched_food", "left")
    status = F.when(F.col("_b").isNull(), F.lit("not_found")).when(F.col("_b.verdict") == "yes", F.lit("matched")).otherwise(
        F.lit("maybe")
    )
    return out.select(
        "searched_food", status.alias("status"), F.col("_b.level").alias("level"), F.col("_b.catalog_row").alias("catalog_row"),
        F.col("_b.food_name").alias("food_name"), F.col("_b.gi").alias("gi"), F.col("_b.score").alias("score"),
    )


def strict_judge(name: Column, hit_name: Column) -> Column:
    """'yes' or 'no' for a doubtful hit, from the word overlap of the two names."""
    return F.when(overlap_score(name, hit_name) >= STRICT_SCORE, F.lit("yes")).otherwise(F.lit("no"))


def review_uncertain(matches: DataFrame, judge=strict_judge) -> DataFrame:
    """The 'maybe' matches judged again with a strict yes or no; any other answer is a no."""
    m = matches.where(F.col("status") == "maybe")
    verdict = F.when(judge(F.col("searched_food"), F.col("food_name")) == "yes", F.lit("yes")).otherwise(F.lit("no"))
    return m.select("searched_food", "catalog_row", "food_name", "gi", verdict.alias("verdict"))


def keyword_tier(name: Column) -> Column:
    """The tier of the first keyword rule that a name meets, else null."""
    rule = F.lit(None).cast("string")
    for tier, words in reversed(TIER_KEYWORDS):
        rule = F.when(F.exists(F.array(*[F.lit(w) for w in words]), lambda w: F.contains(F.lower(name), w)), F.lit(tier)).otherwise(rule)
    return rule


def classify_unmatched(study: Study, unmatched: DataFrame, classifier=keyword_tier) -> DataFrame:
    """A tier for each unmatched name: the tier most often recorded for it, else the classifier's, else 'Med'.

    Any answer outside Low, Med and High is rejected and replaced by the default.
    """
    look = study.raw.gi_lookup.dropDuplicates(["subject_id", "row_no"]).select(
        "subject_id", "row_no", F.trim("gi_food").alias("_tier")
    )
    rows = study.items.select("subject_id", "row_no", "searched_food").join(look, ["subject_id", "row_no"], "inner")
    recorded = rows.where(F.col("_tier").isin(list(TIER_VALUES))).groupBy("searched_food", "_tier").agg(
        F.count(F.lit(1)).alias("_c")
    )
    order = F.create_map(*[x for i, k in enumerate(("Low", "Med", "High")) for x in (F.lit(k), F.lit(i))])
    recorded = recorded.groupBy("searched_food").agg(
        F.max(F.struct(F.col("_c"), -order[F.col("_tier")], F.col("_tier"))).alias("_r")
    ).select("searched_food", F.col("_r._tier").alias("_recorded"))
    rule = classifier(F.col("searched_food"))
    d = unmatched.select("searched_food").distinct().join(recorded, "searched_food", "left")
    answer = F.coalesce(F.col("_recorded"), rule, F.lit("Med"))
    valid = F.when(answer.isin(list(TIER_VALUES)), answer).otherwise(F.lit(DEFAULT_TIER))
    source = F.when(F.col("_recorded").isNotNull(), F.lit("recorded")).when(rule.isNotNull(), F.lit("rule")).otherwise(
        F.lit("default")
    )
    return d.select("searched_food", valid.alias("tier"), tier_value(valid).alias("gi"), source.alias("source"))


def tiered_gi_lookup(study: Study) -> DataFrame:
    """One GI per diary row: known catalog value, else the recorded tier, else High (85)."""
    cat = study.raw.gi_catalog.where(F.col("gi").isNotNull()).select(
        F.lower(F.trim("food_name")).alias("_k"), "catalog_row", "food_name", F.col("gi").cast("int").alias("gi")
    )
    known = cat.groupBy("_k").agg(F.min_by(F.struct("food_name", "gi"), F.col("catalog_row")).alias("_c"))
    items = study.items.select("subject_id", "row_no", F.lower(F.trim("searched_food")).alias("_k"))
    look = study.raw.gi_lookup.dropDuplicates(["subject_id", "row_no"]).select(
        "subject_id", "row_no", F.trim("gi_food").alias("_tier")
    )
    d = items.join(known, "_k", "left").join(look, ["subject_id", "row_no"], "left")
    tier_ok = F.col("_tier").isin(list(TIER_VALUES))
    gi_food = F.when(F.col("_c").isNotNull(), F.col("_c.food_name")).when(tier_ok, F.col("_tier")).otherwise(F.lit(DEFAULT_TIER))
    gi = F.when(F.col("_c").isNotNull(), F.col("_c.gi")).when(tier_ok, tier_value(F.col("_tier"))).otherwise(
        F.lit(TIER_VALUES[DEFAULT_TIER])
    )
    source = F.when(F.col("_c").isNotNull(), F.lit("known")).when(tier_ok, F.lit("guessed")).otherwise(F.lit("default"))
    return d.select("subject_id", "row_no", gi_food.alias("gi_food"), gi.cast("int").alias("gi"), source.alias("source"))


def gi_enrichment(study: Study, judge=default_judge, review=strict_judge, classifier=keyword_tier) -> DataFrame:
    """End to end: every diary row gets one GI from a match, a review, a tier or the default."""
    names = study.items.where(F.col("searched_food") != "").select("searched_food").distinct()
    matches = materialize(match_with_relaxation(study, names, judge, full_catalog(study, include_pages=True)))
    reviewed = review_uncertain(matches, review).where(F.col("verdict") == "yes").select("searched_food")
    accepted = matches.where(F.col("status") == "matched").select("searched_food", "food_name", "gi").unionByName(
        matches.join(reviewed, "searched_food", "inner").select("searched_food", "food_name", "gi")
    )
    unmatched = names.join(accepted.select("searched_food"), "searched_food", "left_anti")
    tiers = classify_unmatched(study, unmatched, classifier)
    items = study.items.select("subject_id", "row_no", "searched_food")
    d = items.join(accepted.withColumnRenamed("gi", "_mgi"), "searched_food", "left").join(
        tiers.withColumnRenamed("gi", "_tgi"), "searched_food", "left"
    )
    gi_food = F.coalesce(F.col("food_name"), F.col("tier"), F.lit(DEFAULT_TIER))
    gi = F.coalesce(F.col("_mgi"), F.col("_tgi"), F.lit(TIER_VALUES[DEFAULT_TIER]))
    source = F.when(F.col("food_name").isNotNull(), F.lit("catalog")).when(F.col("tier").isNotNull(), F.lit("tier")).otherwise(
        F.lit("default")
    )
    return d.select("subject_id", "row_no", "searched_food", gi_food.alias("gi_food"), gi.cast("int").alias("gi"), source.alias("source"))


# Exports.

LOOKUP_COLUMNS = ["subject_id", "row_no", "time_begin", "gi_food", "gi"]


def write_lookup_files(lookup: DataFrame, path: str) -> None:
    """CSV files with a header, one folder per subject, missing times as 'NaN'; text keeps line breaks, quotes and spaces."""
    timed = lookup.select(*LOOKUP_COLUMNS).withColumn("time_begin", F.coalesce("time_begin", F.lit(MISSING)))
    timed.repartition("subject_id").write.mode("errorifexists").partitionBy("subject_id").options(**QUOTED_TEXT).csv(path)


def read_lookup_files(spark: SparkSession, path: str) -> DataFrame:
    d = read_quoted_csv(spark, path)
    return d.select(
        F.col("subject_id").cast("long"),
        F.col("row_no").cast("long"),
        F.when(F.col("time_begin") != MISSING, F.col("time_begin")).alias("time_begin"),
        "gi_food",
        F.col("gi").cast("int"),
    )


def export_gi_lookup_files(study: Study, path: str | None = None) -> DataFrame:
    """Write the lookup as per-subject CSV files, read them back and check the round trip."""
    path = path or new_work_dir(study.spark, "gi-lookup-export")
    src = study.raw.gi_lookup.select(*LOOKUP_COLUMNS)
    write_lookup_files(src, path)
    back = read_lookup_files(study.spark, path)
    expected = src.withColumn("time_begin", F.when(F.col("time_begin") != "NaN", F.col("time_begin")))
    diff = expected.exceptAll(back).count() + back.exceptAll(expected).count()
    if diff:
        raise ValueError(f"GI lookup export does not read back unchanged: {diff} differing rows")
    return back


def _job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(Study(spark, data_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


def catalog_from_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_rows(Study(spark, data_dir).raw.gi_pages)


def review_uncertain_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_uncertain(match_with_relaxation(Study(spark, data_dir)))


def classify_unmatched_foods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    m = match_with_relaxation(s)
    return classify_unmatched(s, m.where(F.col("status") != "matched"))


pending_food_names_job = _job(pending_food_names)
closest_catalog_foods_job = _job(closest_catalog_foods)
food_name_tokens_job = _job(food_name_tokens)
catalog_token_search_job = _job(catalog_token_search)
tiered_gi_lookup_job = _job(tiered_gi_lookup)
match_with_relaxation_job = _job(match_with_relaxation)
gi_enrichment_job = _job(gi_enrichment)
export_gi_lookup_files_job = _job(export_gi_lookup_files)


# Reference SQL (DuckDB, over the raw tables as views of the same names).



_NUM_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_CELL_SQL = "trim(regexp_replace(" + "".join("replace(" for _ in range(7)) + "regexp_replace(x, '<[^>]*>', '', 'g')" + "".join(
    f", '{e}', '{c.replace(chr(39), chr(39) * 2)}')" for e, c in [
        ("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&")
    ]
) + r", '\s+', ' ', 'g'))"

CATALOG_FROM_PAGES_SQL = f"""
WITH p AS (SELECT page_id, regexp_extract(html, '(?is)<table\\b.*?</table>', 0) AS tbl FROM gi_pages WHERE status = 200),
r AS (SELECT page_id, regexp_extract_all(tbl, '(?is)<tr\\b[^>]*>(.*?)</tr>', 1) AS rows FROM p),
e AS (SELECT page_id, unnest(rows) AS row, generate_subscripts(rows, 1) AS i FROM r),
c AS (
  SELECT page_id, CAST(i - 1 AS INTEGER) AS row_index,
    list_transform(regexp_extract_all(row, '(?is)<td\\b[^>]*>(.*?)</td>', 1), lambda x: {_CELL_SQL}) AS cells
  FROM e WHERE i > 1
)
SELECT page_id, row_index, cells[1] AS food_name,
  CASE WHEN regexp_full_match(cells[2], '[+-]?[0-9]+') THEN TRY_CAST(cells[2] AS INTEGER) END AS gi,
  cells[6] AS serving_size,
  CASE WHEN regexp_full_match(cells[7], '{_NUM_RE}') THEN TRY_CAST(cells[7] AS DOUBLE) END AS carb_serving,
  CASE WHEN regexp_full_match(cells[8], '{_NUM_RE}') THEN TRY_CAST(cells[8] AS DOUBLE) END AS gl
FROM c WHERE len(cells) >= 8"""

TOKENS_CTE = f"""{CLEAN_FOOD_CTE},
names AS (SELECT DISTINCT searched_food FROM clean_food WHERE searched_food <> ''),
token_lists AS (
  SELECT searched_food,
    list_filter(list_transform(string_split_regex(searched_food, '\\s+'), lambda p: translate(p, '()''<>', '')), lambda p: p <> '') AS toks
  FROM names
)"""

FOOD_NAME_TOKENS_SQL = f"""
WITH {TOKENS_CTE}
SELECT searched_food, CAST(i AS INTEGER) AS position, toks[i] AS token FROM token_lists, range(1, len(toks) + 1) r(i)"""

CATALOG_TOKEN_SEARCH_SQL = f"""
WITH {TOKENS_CTE}
SELECT t.searched_food, c.catalog_row, c.food_name, CAST(c.gi AS INTEGER) AS gi
FROM token_lists t, gi_catalog c
WHERE len(t.toks) > 0 AND list_bool_and(list_transform(t.toks, lambda x: contains(lower(c.food_name), lower(x))))"""

TIERED_GI_LOOKUP_SQL = f"""
WITH {CLEAN_FOOD_CTE},
known AS (
  SELECT lower(trim(food_name)) AS k, arg_min(food_name, catalog_row) AS food_name, arg_min(gi, catalog_row) AS gi
  FROM gi_catalog WHERE gi IS NOT NULL GROUP BY 1
),
look AS (SELECT DISTINCT subject_id, row_no, trim(gi_food) AS tier FROM gi_lookup)
SELECT f.subject_id, f.row_no,
  CASE WHEN k.k IS NOT NULL THEN k.food_name WHEN l.tier IN ('Low', 'Med', 'High') THEN l.tier ELSE 'High' END AS gi_food,
  CAST(CASE WHEN k.k IS NOT NULL THEN k.gi WHEN l.tier = 'Low' THEN 28 WHEN l.tier = 'Med' THEN 62 ELSE 85 END AS INTEGER) AS gi,
  CASE WHEN k.k IS NOT NULL THEN 'known' WHEN l.tier IN ('Low', 'Med', 'High') THEN 'guessed' ELSE 'default' END AS source
FROM clean_food f
LEFT JOIN known k ON lower(trim(f.searched_food)) = k.k
LEFT JOIN look l ON l.subject_id = f.subject_id AND l.row_no = f.row_no"""

PENDING_FOOD_NAMES_SQL = f"""
WITH {CLEAN_FOOD_CTE},
look AS (SELECT DISTINCT subject_id, row_no, trim(gi_food) AS g FROM gi_lookup),
matched AS (
  SELECT DISTINCT f.searched_food FROM clean_food f JOIN look l ON l.subject_id = f.subject_id AND l.row_no = f.row_no
  WHERE l.g NOT IN ('Low', 'Med', 'High')
)
SELECT searched_food, count(*) AS rows FROM clean_food
WHERE searched_food <> '' AND searched_food NOT IN (SELECT searched_food FROM matched)
GROUP BY searched_food"""

EXPORT_GI_LOOKUP_SQL = """
SELECT subject_id, row_no, CASE WHEN time_begin = 'NaN' THEN NULL ELSE time_begin END AS time_begin, gi_food, gi
FROM gi_lookup"""
