"""Matching food names to the glycemic index catalog with the caller's own judges.

A judge is any function from a list of questions to a list of answers, such as a
call to an outside service. Judges run inside Spark tasks, on many names at once, and
see only the catalog entries that are still in question. Answers can be kept in a
table, so that a later run asks about new names only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycoflow.operators.matching import prefix_hits
from glycoflow.plans.enrichment import DEFAULT_TIER, TIER_VALUES, TOKENS_CTE, food_name_tokens, full_catalog, tier_value
from glycoflow.plans.study import Study
from glycoflow.session import materialize

Judge = Callable[[list[dict]], list[str]]

QUESTION = ["searched_food", "catalog_row", "food_name"]
ANSWERS = "step string, searched_food string, catalog_row long, food_name string, answer string"
OUTCOME = f"searched_food string, status string, catalog_row long, gi_food string, gi int, answers array<struct<{ANSWERS}>>"


class Judges(NamedTuple):
    """Who decides, and how often and how much they are asked.

    ``match`` answers 'yes', 'maybe' or 'no' and ``review`` 'yes' or 'no' to questions with
    ``searched_food, catalog_row, food_name, gi``; ``tier`` answers 'Low', 'Med' or 'High' to
    questions with ``searched_food, tokens``.
    """

    match: Judge
    review: Judge
    tier: Judge
    attempts: int = 3  # times a question is put until its answer is an allowed word
    per_call: int = 100  # questions in one call
    tasks: int = 16  # tasks that ask at the same time


def ask(judge: Judge, questions: list[dict], allowed: tuple[str, ...], attempts: int, per_call: int) -> list[str | None]:
    """The judge's answers; None where no attempt gave an allowed word."""
    answers: list[str | None] = [None] * len(questions)
    for _ in range(attempts):
        unanswered = [i for i, answer in enumerate(answers) if answer is None]
        for start in range(0, len(unanswered), per_call):
            part = unanswered[start : start + per_call]
            for i, answer in zip(part, judge([questions[i] for i in part]), strict=True):
                answers[i] = answer if answer in allowed else None
    return answers


def decide(names: list[dict], judges: Judges) -> list[dict]:
    """Take each name through match, review and tier; known answers are not asked for again."""
    for name in names:
        name |= {"status": "guessed", "catalog_row": None, "gi_food": None, "gi": None, "answers": []}

    def settle(step: str, judge: Judge, allowed: tuple[str, ...], asked: list[tuple[dict, dict, str | None]]) -> list[str | None]:
        new = [(name, question) for name, question, known in asked if known not in allowed]
        given = iter(ask(judge, [question for _, question in new], allowed, judges.attempts, judges.per_call))
        answers = [known if known in allowed else next(given) for _, _, known in asked]
        for (name, question, known), answer in zip(asked, answers):
            if answer and answer != known:
                name["answers"].append({"step": step, "answer": answer, **{k: question.get(k) for k in QUESTION}})
        return answers

    def entry(name: dict, place: int) -> dict:
        return {"searched_food": name["searched_food"], **{k: name["entries"][place][k] for k in ("catalog_row", "food_name", "gi")}}

    doubtful, accepted, place = [], [], 0
    searching = [name for name in names if name["entries"]]
    while searching:
        verdicts = settle("match", judges.match, ("yes", "maybe", "no"), [(n, entry(n, place), n["entries"][place]["match"]) for n in searching])
        accepted += [(n, place, "matched") for n, verdict in zip(searching, verdicts) if verdict == "yes"]
        doubtful += [(n, place) for n, verdict in zip(searching, verdicts) if verdict == "maybe"]
        place += 1
        searching = [n for n, verdict in zip(searching, verdicts) if verdict in ("no", None) and place < len(n["entries"])]
    verdicts = settle("review", judges.review, ("yes", "no"), [(n, entry(n, at), n["entries"][at]["review"]) for n, at in doubtful])
    accepted += [(n, at, "reviewed") for (n, at), verdict in zip(doubtful, verdicts) if verdict == "yes"]
    for name, at, status in accepted:
        found = name["entries"][at]
        name |= {"status": status, "catalog_row": found["catalog_row"], "gi_food": found["food_name"], "gi": found["gi"]}
    rest = [n for n in names if n["status"] == "guessed"]
    tiers = settle("tier", judges.tier, tuple(TIER_VALUES), [(n, {"searched_food": n["searched_food"], "tokens": n["tokens"]}, n["tier"]) for n in rest])
    for name, tier in zip(rest, tiers):
        name["gi_food"] = tier or DEFAULT_TIER
    return names


def entries_in_question(tokens: DataFrame, catalog: DataFrame) -> DataFrame:
    """``searched_food, prefix, catalog_row``: the lowest catalog row for each number of leading tokens.

    Fewer tokens are worth a question only where they bring up another row.
    """
    lowest = prefix_hits(tokens, catalog, ["searched_food"]).groupBy("searched_food", "prefix").agg(F.min("catalog_row").alias("catalog_row"))
    longer = Window.partitionBy("searched_food").orderBy(F.col("prefix").desc()).rowsBetween(Window.unboundedPreceding, -1)
    seen = lowest.withColumn("_seen", F.min("catalog_row").over(longer))
    return seen.where("_seen is null or catalog_row < _seen").drop("_seen")


def kept_answers(spark: SparkSession, path: str | None) -> DataFrame:
    """The answers of earlier runs, one for each question; none if the table does not exist yet."""
    try:
        kept = spark.read.schema(ANSWERS).parquet(path) if path else spark.createDataFrame([], ANSWERS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        kept = spark.createDataFrame([], ANSWERS)
    return kept.groupBy("step", *QUESTION).agg(F.min("answer").alias("answer"))


def judge_food_matches(study: Study, judges: Judges, answers_path: str | None = None) -> DataFrame:
    """One row per searched name: its catalog entry, or a guessed tier.

    The match judge sees the lowest catalog row that holds all tokens of the name. After
    'no', or without a row, the last token is dropped. 'maybe' ends the search, and the review
    judge decides. A question without an allowed answer counts as 'no', or as the highest
    tier, and is put again in the next run. New answers are added to the table at ``answers_path``.
    """
    catalog = full_catalog(study).where("gi is not null").dropDuplicates(["catalog_row"])
    tokens = food_name_tokens(study)
    kept = kept_answers(study.spark, answers_path)
    entries = entries_in_question(tokens, catalog).join(catalog, "catalog_row")
    for step in ("match", "review"):
        known = kept.where(F.col("step") == step).select(*QUESTION, F.col("answer").alias(step))
        entries = entries.join(known, QUESTION, "left")
    fields = F.struct((-F.col("prefix")).alias("order"), "catalog_row", "food_name", "gi", "match", "review")
    entries = entries.groupBy("searched_food").agg(F.sort_array(F.collect_list(fields)).alias("entries"))
    names = tokens.groupBy("searched_food").agg(F.sort_array(F.collect_list(F.struct("position", "token")))["token"].alias("tokens"))
    tiers = kept.where("step = 'tier'").select("searched_food", F.col("answer").alias("tier"))
    asked = names.join(entries, "searched_food", "left").join(tiers, "searched_food", "left").repartition(judges.tasks, "searched_food")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answer = pa.struct([
            ("step", pa.string()), ("searched_food", pa.string()), ("catalog_row", pa.int64()), ("food_name", pa.string()), ("answer", pa.string())
        ])
        schema = pa.schema([
            ("searched_food", pa.string()), ("status", pa.string()), ("catalog_row", pa.int64()),
            ("gi_food", pa.string()), ("gi", pa.int32()), ("answers", pa.list_(answer)),
        ])
        for batch in batches:
            yield pa.RecordBatch.from_pylist(decide(batch.to_pylist(), judges), schema=schema)

    # Written once, so that no judge is asked twice when the result is read again.
    decided = materialize(asked.mapInArrow(run, OUTCOME))
    if answers_path:
        decided.select(F.inline("answers")).write.mode("append").parquet(answers_path)
    gi = F.coalesce("gi", tier_value(F.col("gi_food"))).cast("int")
    return decided.select("searched_food", "status", "catalog_row", "gi_food", gi.alias("gi"))


# Judges that answer by number, to try the steps without an outside service.
NUMBER_JUDGES = Judges(
    match=lambda questions: [("no", "yes", "maybe")[q["catalog_row"] % 3] for q in questions],
    review=lambda questions: ["no" if q["catalog_row"] % 2 else "yes" for q in questions],
    tier=lambda questions: [("High", "Med", "Low")[len(q["tokens"]) % 3] for q in questions],
)


def judge_food_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every searched name with the catalog entry or tier that judges by number give it."""
    return judge_food_matches(Study(spark, data_dir), NUMBER_JUDGES)


# Reference SQL (DuckDB, over the raw tables as views of the same names).
JUDGE_FOOD_MATCHES_SQL = f"""
WITH {TOKENS_CTE},
first_rows AS (
  SELECT t.searched_food, m, min(c.catalog_row) AS catalog_row
  FROM token_lists t, range(1, len(t.toks) + 1) r(m), gi_catalog c
  WHERE c.gi IS NOT NULL AND list_bool_and(list_transform(t.toks[1:m], lambda x: contains(lower(c.food_name), lower(x))))
  GROUP BY 1, 2
),
ends AS (SELECT searched_food, arg_max(catalog_row, m) AS last_row FROM first_rows WHERE catalog_row % 3 <> 0 GROUP BY 1),
decided AS (
  SELECT t.searched_food, len(t.toks) % 3 AS size,
    CASE WHEN last_row % 3 = 1 THEN 'matched' WHEN last_row % 2 = 0 THEN 'reviewed' ELSE 'guessed' END AS status, last_row
  FROM token_lists t LEFT JOIN ends USING (searched_food) WHERE len(t.toks) > 0
)
SELECT searched_food, status, c.catalog_row,
  CASE WHEN status <> 'guessed' THEN c.food_name WHEN size = 0 THEN 'High' WHEN size = 1 THEN 'Med' ELSE 'Low' END AS gi_food,
  CAST(CASE WHEN status <> 'guessed' THEN c.gi WHEN size = 0 THEN 85 WHEN size = 1 THEN 62 ELSE 28 END AS INTEGER) AS gi
FROM decided LEFT JOIN gi_catalog c ON status <> 'guessed' AND c.catalog_row = last_row"""
