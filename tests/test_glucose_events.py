"""Spells, curve shapes, heart beats, fits and imports on rows built here, against values worked out by hand.

All readings, meals and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycoflow.operators.crossval import fold_scores, left_out_fits
from glycoflow.operators.matching import closest_hits, name_tokens
from glycoflow.plans import classifiers, enrichment, episodes, meals, panel, profiling
from glycoflow.plans.study import Study
from glycoflow.session import new_work_dir
from glycoflow.sources import gi_files, wrist

BASE = dt.datetime(2024, 1, 8, 6, 0, 0)
MEALS = "subject_id long, time_begin timestamp_ntz, items long, total_carb double"


def at(minutes):
    return BASE + dt.timedelta(minutes=minutes)


def study_of(spark, export=(), raw=None, **tables):
    """A study whose glucose export has the lines ``(subject, minute, value)``; other tables are given as they are."""
    study = Study(spark, "/nowhere")
    lines = [(s, 13 + i, at(m).strftime("%Y-%m-%dT%H:%M:%S"), "EGV", v) for i, (s, m, v) in enumerate(export)]
    exports = spark.createDataFrame(lines, "subject_id long, row_no long, ts_text string, event_type string, glucose_value string")
    study.raw = SimpleNamespace(cgm_export=exports, **(raw or {}))
    study.__dict__.update(tables)
    return study


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_spells_end_at_gaps_and_other_readings(spark):
    # The 5th percentile of the numbers is about 101 and the 95th almost 200.
    plain = [(1, 1000 + 5 * i, str(101 + i)) for i in range(17)]
    export = [(1, 0, "200"), (1, 5, " high "), (1, 20, "200"), (1, 36, "199"), (1, 41, "120"), (1, 46, "80"), (1, 50, "junk"), (1, 56, "LOW"), *plain]
    given = spark.createDataFrame([(1, at(0), 1, 1.0), (1, at(30), 1, 1.0), (1, at(46.5), 1, 1.0), (2, at(0), 1, 1.0)], MEALS)
    study = study_of(spark, [*export, (2, 0, "High")], meals=given)
    found = rows(episodes.glucose_episodes(study).where("start_ts < '2024-01-08 12:00:00'"), "subject_id", "kind", "start_ts")
    assert found == [
        (1, "high", at(0), at(20), 3, 200.0, at(0), 0),
        (1, "low", at(46), at(56), 2, 80.0, at(30), 16 * 60),
        (2, "high", at(0), at(0), 1, None, at(0), 0),
    ]


@pytest.mark.parametrize("ends", [(False, False), (True, False), (True, True)])
def test_signals_around_overlapping_spells(spark, ends):
    signal = spark.createDataFrame([(1, at(m), float(m)) for m in range(-31, 60)], "subject_id long, ts timestamp_ntz, value double")
    acc = signal.select("subject_id", "ts", F.col("value").alias("x"), F.lit(None).cast("double").alias("y"), (-F.col("value")).alias("z"))
    study = study_of(spark, [(1, 10, "90"), (1, 40, "Low"), (2, 0, "70")], hr=signal.union(signal).withColumnRenamed("value", "hr"), eda=signal, temp=signal.where("value < 0"), acc_scaled=acc.union(acc))
    spells = spark.createDataFrame([(1, at(0), at(5)), (1, at(20), at(20)), (3, at(0), at(0))], "subject_id long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    found = episodes.signals_around(study, spells, 30 * 60, *ends)
    counts = {(r["start_ts"], r["signal"]): r["count"] for r in found.groupBy("start_ts", "signal").count().collect()}
    expected = {}
    for start, end in ((0, 5), (20, 20)):
        inside = [m for m in range(-31, 60) if start - 30 < m < end + 30 or (ends[0] and m == start - 30) or (ends[1] and m == end + 30)]
        own = {"hr": 2 * len(inside), "eda": len(inside), "x": len(inside), "z": len(inside), "temp": sum(m < 0 for m in inside), "glucose": 1}
        expected |= {(at(start), s): n for s, n in own.items() if n}
    assert counts == expected


def test_shape_of_curves(spark):
    curves = {
        0: [(0, 100), (15, 90), (30, 130), (60, 160), (90, 100), (120, 80)],  # starts to rise after a dip, and comes back
        1000: [(5, 150), (65, 120)],  # falls from the start
        2000: [],
        3000: [(0, 100), (60, 160), (120, 160), (180, 130)],  # never comes back; the earlier of two peaks counts
    }
    given = spark.createDataFrame([(1, at(m), 1, 1.0) for m in curves], MEALS)
    study = study_of(spark, [(1, m + t, str(g)) for m, c in curves.items() for t, g in c], meals_table=given)
    found = rows(meals.meal_response_shape(study), "time_begin")
    # Between 15 and 30 minutes the line from 90 to 130 crosses 100 after a quarter of the way.
    first = 0.25 * 30 * 30 / (2 * 40) + 0.5 * (30 + 60) / 2 + 0.5 * 60 / 2
    assert [r[2:5] for r in found] == [(100.0, 900, 5400), (150.0, None, None), (None, None, None), (100.0, 0, None)]
    assert np.allclose([found[0][5], found[1][5], found[3][5]], [first, 0, 30 + 60 + 45]) and found[2][5] is None


def test_heart_beats_pair_only_when_none_is_missing(spark):
    beats = [(60.0, 0.8), (60.8, 0.8), (61.81, 1.0), (64.0, 0.9), (64.93, 0.9), (301.0, 0.7)]
    ibi = spark.createDataFrame([(1, BASE + dt.timedelta(seconds=s), v) for s, v in beats], "subject_id long, ts timestamp_ntz, value double")
    found = rows(panel.heart_rate_variability(study_of(spark, [(1, 5, "100"), (1, 10, "Low"), (1, 15, "90")], ibi=ibi), longest=F.max("value")), "ts")
    values = [v for _, v in beats[:5]]
    # 61.81 is 10 ms late and pairs; 64.93 is 30 ms late and does not.
    assert found[0][2:3] + found[0][5:6] == (5, 2) and found[0][7] == 1.0
    assert np.allclose([found[0][3], found[0][4], found[0][6]], [np.mean(values), np.std(values, ddof=1), np.sqrt(0.2**2 / 2)])
    assert found[1][2:] == (1, 0.7, None, 0, None, 0.7) and found[2][2:] == (0, None, None, 0, None, None)


def test_fits_on_other_keys_equal_fits_on_their_rows(spark):
    rng = np.random.default_rng(1)
    data = [(int(k), float(np.round(a, 1)), 5.0 if k else float(b), float(np.round(2 * a, 1)), float(np.round(a + rng.normal(), 2))) for k, a, b in zip(rng.integers(0, 5, 200), rng.uniform(0, 300, 200), rng.uniform(0, 9, 200))]
    df = spark.createDataFrame(data, "subject_id long, a double, b double, c double, y double")
    for row in left_out_fits(df, "subject_id", ["a", "b", "c"], "y").collect():
        rest = np.array([r[1:] for r in data if r[0] != row["subject_id"]])
        x, y = rest[:, :3] - rest[:, :3].mean(axis=0), rest[:, 3]
        slopes = np.linalg.lstsq(x, y - y.mean(), rcond=1e-8)[0]  # c is twice a; b is constant without subject 0
        assert (row["own"], row["others"]) == (200 - len(rest), len(rest))
        assert np.allclose([*row["slopes"], row["intercept"], row["mean"]], [*slopes, y.mean() - rest[:, :3].mean(axis=0) @ slopes, y.mean()], atol=1e-5)
    alone = left_out_fits(df.where("subject_id = 1"), "subject_id", ["a"], "y").first()
    assert alone["others"] == 0 and alone["slopes"] is None
    assert left_out_fits(df.where("false"), "subject_id", ["a"], "y").count() == 0


def test_cross_validation_takes_the_callers_model(spark):
    data = [(1, i % 2, float(i), 3.0 * i + 1, 7.0) for i in range(10)]
    df = spark.createDataFrame(data, "subject_id long, fold int, a double, glucose double, flat double")

    def last_value(x, y):
        return lambda new: np.full(len(new), y[-1])

    sets = {"line": ["a", "flat"], "flat": ["flat"]}
    linear = {r["feature_set"]: (r["n"], r["score"]) for r in fold_scores(df, sets).collect()}
    even, odd = np.arange(0, 10, 2) * 3.0 + 1, np.arange(1, 10, 2) * 3.0 + 1
    assert linear["line"][0] == 10 and abs(linear["line"][1]) < 1e-9
    assert np.isclose(linear["flat"][1], np.mean([np.sqrt(np.mean((even - odd.mean()) ** 2)), np.sqrt(np.mean((odd - even.mean()) ** 2))]))
    own = fold_scores(df, {"flat": ["flat"]}, last_value).first()["score"]
    assert np.isclose(own, np.mean([np.sqrt(np.mean((even - 28) ** 2)), np.sqrt(np.mean((odd - 25) ** 2))]))


def test_closest_foods_whichever_word_is_missing(spark):
    catalog = spark.createDataFrame([(0, "Rye bread, WHOLE grain"), (1, "White bread"), (2, "Whole milk"), (3, "Ale")], "catalog_row long, food_name string")
    names = spark.createDataFrame([("Brand whole Bread bread",), ("white whole",), ("xyz",)], "searched_food string")
    found = rows(closest_hits(name_tokens(names), catalog, ["searched_food"]), "searched_food", "catalog_row")
    assert found == [("Brand whole Bread bread", 0, 3, 2), ("white whole", 0, 2, 1), ("white whole", 1, 2, 1), ("white whole", 2, 2, 1)]


ODD_NAMES = ["plain", " outer  spaces ", 'a "quoted" name', "comma, name", "two\nlines", "win\r\nlines", "back\\slash", 'end\\"', "", "NaN", '"', "é\ttab"]


def test_foreign_lists_are_read_by_record(spark):
    path = new_work_dir(spark, "lists")
    lines = [(s, "2024-01-08 06:00:00" if i % 2 else "NaN", name, i) for s in (7, 8) for i, name in enumerate(ODD_NAMES)]
    table = spark.createDataFrame(lines, "subject_id long, time_begin string, GI_Food string, GI int").coalesce(1)
    table.write.partitionBy("subject_id").options(**gi_files.QUOTED_TEXT).csv(path)
    records = gi_files.read_gi_files(spark, f"{path}/*", r"subject_id=(\d+)/")
    diary = spark.createDataFrame([(7, 3 * i) for i in range(1, 20)] + [(8, 5)], "subject_id long, row_no long")
    found = rows(gi_files.line_up_with_diary(records, diary), "subject_id", "record")
    expected = [(s, i + 1, BASE if i % 2 else None, n, i, 3 * i + 3 if s == 7 else 5 if i == 0 else None) for s in (7, 8) for i, n in enumerate(ODD_NAMES)]
    assert found == expected


def test_lookup_export_keeps_every_text(spark):
    table = [(1, i, None if i % 3 == 0 else "2024-01-08 06:00:00", name, i) for i, name in enumerate([*ODD_NAMES, None])]
    lookup = spark.createDataFrame(table, "subject_id long, row_no long, time_begin string, gi_food string, gi int")
    back = enrichment.export_gi_lookup_files(study_of(spark, raw={"gi_lookup": lookup}))
    assert rows(back, "row_no") == table


def test_catalog_file_with_an_unnamed_column(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text(',food_name,gi,serving_size,carb_serving,gl\n0,"Bread, ""dark""",50,30 g,12.5,NaN\n1,NaN,NaN,150g,NaN,3.0\n')
    found = rows(gi_files.read_catalog_csv(spark, str(tmp_path / "catalog.csv")), "catalog_row")
    assert found == [(0, 'Bread, "dark"', 50, "30 g", 12.5, None), (1, "NaN", None, "150g", None, 3.0)]


def test_second_sixty_is_no_time(spark):
    study = study_of(spark, [(1, 0, "100")])
    study.raw.cgm_export = study.raw.cgm_export.withColumn("ts_text", F.lit("2024-01-08T10:00:60"))
    assert study.glucose.count() == 0


def test_time_slice_holds_whole_days(spark):
    study = study_of(spark, [(1, -361, "1"), (1, -360, "2"), (1, 1000, "3"), (1, 2519, "4"), (1, 2520, "5")])
    found = profiling.glucose_time_slice(study, "2024-01-08", "2024-01-09")
    assert sorted(r["glucose"] for r in found.collect()) == [2.0, 3.0, 4.0]


def test_classifier_table_reads_no_wrist_signal(spark, data_root):
    plan = classifiers.classifier_training_table(Study(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().toString()
    assert "wrist_" not in plan


def test_heart_rate_lines_without_a_time_are_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(wrist, "HR_BLOCK_ROWS", 4)
    # Two lines a minute around a long stretch of unreadable times.
    times = ["1/8/24 6:00", "1/8/24 6:00", *["?"] * 20, None, "1/8/24 6:01", "1/8/24 6:01", "1/8/24 6:02"]
    lines = [(1, i + 1, t, None if i == 1 else float(i)) for i, t in enumerate(times)]
    found = rows(wrist.hr_series(spark.createDataFrame(lines, "subject_id long, row_no long, datetime string, hr double")), "row_no")
    assert [r[2] for r in found] == [at(0), at(0.5), *[None] * 21, at(1), at(1.5), at(2)]
    assert [r[3] for r in found] == [float(i) for i in range(len(times))]
