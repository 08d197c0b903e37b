"""Model fits recover planted parameters; enrichment gives every diary row one GI."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from glycoflow.operators.arima import choose_d, hannan_rissanen
from glycoflow.operators.logistic import fit_logistic_pooled
from glycoflow.plans import enrichment, panel, regression
from glycoflow.plans.panel import PANEL_VALUES
from glycoflow.plans.study import Study
from glycoflow.session import SHORT_ROWS_CONF


def test_hannan_rissanen_recovers_ar1():
    rng = np.random.default_rng(9)
    w = np.zeros(3000)
    for t in range(1, len(w)):
        w[t] = 0.7 * w[t - 1] + rng.normal()
    c, phi, theta = hannan_rissanen(w, 1, 0, const=True)
    assert phi[0] == pytest.approx(0.7, abs=0.05) and len(theta) == 0
    assert choose_d(np.cumsum(rng.normal(size=2000))) >= 1


def test_pooled_logistic_gradient_is_zero(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=300)
    y = rng.random(300) < 1 / (1 + np.exp(-(-0.5 + 2.0 * x)))
    df = spark.createDataFrame(pd.DataFrame({"x": x, "label": y}))
    beta, n = fit_logistic_pooled(df, ["x"], "label")
    p = 1 / (1 + np.exp(-(beta[0] + beta[1] * x)))
    grad = np.array([np.sum(y - p), np.sum((y - p) * x)])
    assert n == 300 and np.max(np.abs(grad)) < 1e-4


def test_pooled_logistic_without_estimate(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": [0.0, 1.0, 2.0, 3.0], "label": [False, False, True, True]}))
    assert fit_logistic_pooled(df, ["x"], "label")[0] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_diary_row_gets_one_gi(spark, data_root, folder):
    study = Study(spark, f"{data_root}/{folder}")
    out = enrichment.gi_enrichment(study)
    items = study.items.select("subject_id", "row_no").distinct().count()
    assert out.select("subject_id", "row_no").distinct().count() == items
    assert out.count() == study.items.count()
    assert out.where(F.col("gi").isNull()).count() == 0
    matches = enrichment.match_with_relaxation(study)
    statuses = {r[0] for r in matches.select("status").distinct().collect()}
    assert statuses <= {"matched", "maybe", "not_found"}
    assert matches.count() == enrichment.pending_food_names(study).count()
    tiers = enrichment.classify_unmatched(study, matches.where(F.col("status") != "matched"))
    assert {r[0] for r in tiers.select("tier").distinct().collect()} <= {"Low", "Med", "High"}


def test_every_classifier_keeps_its_rows(spark):
    """Models that cannot be estimated and splits without rows still report counts of 0."""
    from glycoflow.plans.classifiers import CUTOFFS, MODELS, compare_classifiers

    features = sorted({c for own in MODELS.values() for c in own})
    rows = [(i % 2 == 0, "train", *(float(i % 7 + j) for j in range(len(features)))) for i in range(20)]
    training = spark.createDataFrame(rows, "high_glucose boolean, split string, " + ", ".join(f"{c} double" for c in features))
    fits = {m: (None if m else [0.0] * (len(MODELS[m]) + 1), 20) for m in CUTOFFS}
    found = {(r["model"], r["split"]): r for r in compare_classifiers(training, fits).collect()}
    assert set(found) == {(m, s) for m in CUTOFFS for s in ("train", "test")}
    first = min(CUTOFFS)
    assert found[first, "train"]["n"] == 20 and found[first, "test"]["n"] == 0
    assert all(r["n"] == 0 and r["auc"] is None and r["sensitivity"] is None for key, r in found.items() if key != (first, "train"))


def test_relaxation_drops_the_rarest_token_and_skips_rows_without_gi(spark):
    from glycoflow.plans.enrichment import match_with_relaxation

    names = spark.createDataFrame([("reduced fat brown rice - takeaway",)], "searched_food string")
    catalog = [(0, "Brown rice", None), (1, "Brown rice, boiled", 50), (2, "Low fat milk", 30), (3, "Rice cakes", 80), (4, "Brown bread", 70)]
    catalog = spark.createDataFrame(catalog, "catalog_row long, food_name string, gi int")
    always = lambda name, hit: F.lit("yes")
    found = match_with_relaxation(None, names, always, catalog).first()
    assert (found["status"], found["catalog_row"]) == ("matched", 1)


def test_a_reopened_glucose_table_keeps_later_merges(spark):
    from glycoflow.plans.ingest import GlucoseTable
    from glycoflow.session import new_work_dir

    def readings(minute):
        return spark.sql(f"select 1L as subject_id, timestamp_ntz '2024-01-08 10:{minute}:00' as ts, 100.0D as glucose")

    path = new_work_dir(spark, "glucose") + "/table"
    GlucoseTable(spark, path).create(readings("00"))
    for i, minute in enumerate(("05", "10")):
        GlucoseTable(spark, path).merge(readings(minute), i + 2)
    assert GlucoseTable(spark, path).current().count() == 3


def _noted_batches(spark, rows):
    """A made-up panel of one subject whose calories are the number of rows that came to Python together."""

    def note(batches):
        for batch in batches:
            at = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_pandas(pd.DataFrame({"pos": at + 1, "glucose": 100.0 + at % 7, "calorie": float(len(at))}), preserve_index=False)

    noted = spark.range(0, rows, 1, 1).mapInArrow(note, "pos long, glucose double, calorie double")
    others = [F.sin(F.col("pos") * (i + 2)).alias(c) for i, c in enumerate(PANEL_VALUES) if c not in ("glucose", "calorie")]
    return noted.select(F.lit(1).cast("long").alias("subject_id"), F.timestamp_seconds(F.col("pos") * 300).cast("timestamp_ntz").alias("ts"),
                        "pos", F.lit(rows).cast("long").alias("n"), "glucose", "calorie", *others)


@pytest.fixture
def short_batches(spark):
    """A session that sends Python few bytes at a time."""
    key = next(iter(SHORT_ROWS_CONF))
    before = spark.conf.get(key)
    spark.conf.set(key, "64")
    yield key
    assert spark.conf.get(key) == "64"
    spark.conf.set(key, before)


def test_panel_is_written_without_a_byte_limit_for_batches(spark, short_batches, monkeypatch):
    rows = _noted_batches(spark, 60)
    assert rows.agg(F.max("calorie")).first()[0] < 60
    monkeypatch.setattr(panel, "forecast_panel", lambda study: rows)
    assert {r[0] for r in panel.written_forecast_panel(None).select("calorie").collect()} == {60.0}
    assert not spark.catalog.listTables("global_temp")


@pytest.mark.parametrize("model", [regression.compare_feature_sets, regression.panel_regression_cv])
def test_models_read_the_written_panel(spark, monkeypatch, model):
    monkeypatch.setattr(panel, "forecast_panel", lambda study: _noted_batches(spark, 60))
    found = model(Study(spark, "/none"))
    assert "MapInArrow" not in found._jdf.queryExecution().optimizedPlan().toString() and found.count() > 0
