"""Judged food matches on made-up names and catalog entries."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from glycoflow.plans import enrichment
from glycoflow.plans.judging import Judges, ask, judge_food_matches
from glycoflow.plans.study import Study
from glycoflow.session import new_work_dir

CATALOG = [(1, "Apple pie", 40), (2, "Apple", 36), (3, "Red apple juice", 44), (4, "Bread", None), (5, "Brown bread roll", 70), (6, "Oat milk", 69)]


def study_of(spark, *names):
    study = Study(spark, "/nowhere")
    study.raw = SimpleNamespace(gi_catalog=spark.createDataFrame(CATALOG, "catalog_row long, food_name string, gi int"))
    study.items = spark.createDataFrame([(name,) for name in names], "searched_food string")
    return study


def match(questions):
    verdicts = {"Apple pie": "no", "Red apple juice": "yes", "Brown bread roll": "maybe", "Oat milk": "maybe"}
    return [verdicts[q["food_name"]] for q in questions]


def review(questions):
    return ["yes" if q["gi"] == 70 else "no" for q in questions]


def tier(questions):
    return ["Low" if "pie" in q["tokens"] else "unsure" for q in questions]


def refuse(questions):
    raise AssertionError(f"asked again: {questions}")


def outcome(df):
    return {r["searched_food"]: tuple(r)[1:] for r in df.collect()}


def test_judges_decide_and_are_not_asked_twice(spark):
    path = new_work_dir(spark, "answers")
    names = ["apple juice", "apple pie", "bread (white)", "oat", "oat", "", "()", "zzz"]
    expected = {
        "apple juice": ("matched", 3, "Red apple juice", 44),
        "apple pie": ("guessed", None, "Low", 28),
        "bread (white)": ("reviewed", 5, "Brown bread roll", 70),
        "oat": ("guessed", None, "High", 85),
        "zzz": ("guessed", None, "High", 85),
    }
    assert outcome(judge_food_matches(study_of(spark, *names), Judges(match, review, tier), path)) == expected
    # Only the names whose tier was never given in an allowed word are asked about again.
    later = Judges(refuse, refuse, lambda questions: ["Med" if q["searched_food"] in ("oat", "zzz") else "High" for q in questions])
    expected |= {"oat": ("guessed", None, "Med", 62), "zzz": ("guessed", None, "Med", 62)}
    assert outcome(judge_food_matches(study_of(spark, *names), later, path)) == expected
    assert outcome(judge_food_matches(study_of(spark, *names), Judges(refuse, refuse, refuse), path)) == expected


def test_unclear_answers_are_asked_for_again_a_few_times():
    calls = []

    def judge(questions):
        calls.append(list(questions))
        return ["yes" if q["n"] < len(calls) else "Yes, I think" for q in questions]

    assert ask(judge, [{"n": n} for n in (0, 2, 9)], ("yes", "no"), attempts=3, per_call=10) == ["yes", "yes", None]
    assert [[q["n"] for q in call] for call in calls] == [[0, 2, 9], [2, 9], [2, 9]]


def test_callers_rules_replace_the_word_overlap(spark):
    doubtful = spark.createDataFrame([("a", "maybe", 1, "b", 5), ("c", "matched", 2, "d", 6)], "searched_food string, status string, catalog_row long, food_name string, gi int")
    for answer, verdict in (("yes", "yes"), ("perhaps", "no")):
        assert [r["verdict"] for r in enrichment.review_uncertain(doubtful, lambda name, hit: F.lit(answer)).collect()] == [verdict]
