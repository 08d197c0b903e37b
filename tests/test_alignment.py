"""Alignment, windows, cohorts and per-subject fits on rows built here, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycoflow.functions.time import from_micros, to_micros
from glycoflow.operators.arima import css_residuals
from glycoflow.operators.intervals import closed_window_means, second_bins
from glycoflow.operators.linear import simple_regression
from glycoflow.plans.panel import align_samples
from glycoflow.plans.study import Study

BASE = dt.datetime(2024, 1, 8, 6, 0, 0)
EPOCH = dt.datetime(1970, 1, 1)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def samples(spark, rows):
    return spark.createDataFrame([(1, at(s), v) for s, v in rows], "subject_id long, ts timestamp_ntz, value double")


def test_caller_aggregates_per_reading(spark):
    anchors = spark.createDataFrame([(1, at(0)), (1, at(300)), (1, at(600)), (2, at(0))], "subject_id long, ts timestamp_ntz")
    values = samples(spark, [(-300, 9.0), (-299.5, 1.0), (0, 3.0), (0.25, 5.0), (300, 7.0), (601, 8.0)])
    got = align_samples(values, anchors, largest=F.max("value"), each=F.sort_array(F.collect_list("value")))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, at(0), 3.0, [1.0, 3.0]), (1, at(300), 7.0, [5.0, 7.0]), (1, at(600), None, None), (2, at(0), None, None)
    ]


def test_closed_windows_count_samples_at_both_ends(spark):
    bins = second_bins(samples(spark, [(-0.5, 100.0), (0, 1.0), (0.5, 2.0), (10, 6.0), (10.5, 100.0), (20, None)]), ["subject_id"], "ts", "value")
    start = int((BASE - EPOCH).total_seconds())
    windows = spark.createDataFrame([(1, "a", start, start + 10), (1, "none", start + 15, start + 25)], "subject_id long, name string, lo long, hi long")
    got = closed_window_means(windows, bins, ["subject_id"], ["subject_id", "name"], "lo", "hi", "mean")
    assert list(map(tuple, got.collect())) == [(1, "a", 3.0)]


def test_simple_regression_needs_two_different_x(spark):
    rows = [(1, 0.0, 1.0), (1, 1.0, 3.0), (1, 2.0, 4.0), (1, None, 9.0), (2, 1.0, 2.0), (2, 1.0, 3.0)]
    fits = simple_regression(spark.createDataFrame(rows, "subject_id long, x double, y double"), ["subject_id"], "y", "x")
    one, two = sorted(fits.collect())
    slope, intercept = np.polyfit([0, 1, 2], [1, 3, 4], 1)
    assert one["n"] == 3 and np.allclose([one["slope"], one["intercept"]], [slope, intercept])
    assert np.isclose(one["r2"], np.corrcoef([0, 1, 2], [1, 3, 4])[0, 1] ** 2)
    assert tuple(two) == (2, 2, None, None, None)


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_time_arithmetic_ignores_the_session_zone(spark, zone):
    times = [dt.datetime(2024, 3, 10, 2, 30, 0, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 500000)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select("t", to_micros("t"), from_micros(to_micros("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, rows)) == sorted((t, (t - EPOCH) // dt.timedelta(microseconds=1), t) for t in times)


def test_residuals_step_by_step():
    w, c, phi, theta = np.random.default_rng(2).normal(size=50), 0.3, np.array([0.5, -0.2]), np.array([0.4, 0.1, 0.2])
    e = np.zeros(50)
    for t in range(50):
        lagged = sum(phi[i] * w[t - 1 - i] for i in range(2) if t > i) + sum(theta[j] * e[t - 1 - j] for j in range(3) if t > j)
        e[t] = w[t] - c - lagged
    assert np.allclose(css_residuals(w, c, phi, theta), e)


def test_study_of_a_cohort(spark, data_root):
    folder = f"{data_root}/sf0.01"
    some = sorted(r[0] for r in Study(spark, folder).roster.select("subject_id").collect())[:2]
    for cohort in (some, spark.createDataFrame([(s,) for s in some], "subject_id long")):
        study = Study(spark, folder, subjects=cohort)
        assert sorted(r[0] for r in study.roster.select("subject_id").collect()) == some
        assert {r[0] for r in study.glucose.select("subject_id").distinct().collect()} <= set(some)
