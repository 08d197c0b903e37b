"""Distributed operators against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from glycoflow.operators.arima import arima_fit_forecast, arima_order_search
from glycoflow.operators.evaluation import auc, roc_points, youden
from glycoflow.operators.filters import (
    CONV_BLOCK,
    PAD_ROWS,
    _conv,
    butter_highpass,
    highpass_recursive,
    highpass_zero_phase,
    impulse_response,
    movement_bins,
    signal_bins,
)
from glycoflow.functions.time import parse_iso, to_micros
from glycoflow.functions.units import magnitude
from glycoflow.operators.intervals import bucketed_range_join, second_bins
from glycoflow.operators.linear import fit_centred_min_norm
from glycoflow.operators.logistic import newton_logistic
from glycoflow.operators.sequence import linear_fill, number_rows

BASE = dt.datetime(2024, 1, 1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 500)), min_size=1, max_size=60, unique=True))
def test_block_numbering_equals_row_number(spark, rows):
    df = spark.createDataFrame(rows, "k long, t long")
    got = number_rows(df, ["k"], "t", 37, pos_col="pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("t")).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 2), st.integers(0, 300), st.integers(0, 120)), min_size=1, max_size=15),
    st.lists(st.tuples(st.integers(1, 2), st.integers(0, 450)), min_size=1, max_size=40),
)
def test_bucketed_join_equals_naive_join(spark, intervals, points):
    iv = spark.createDataFrame([(k, i, lo, lo + w) for i, (k, lo, w) in enumerate(intervals)], "k long, id long, lo long, hi long")
    pts = spark.createDataFrame([(k, j, t) for j, (k, t) in enumerate(points)], "k long, pid long, t long")
    for lo_closed in (True, False):
        got = bucketed_range_join(iv, pts, ["k"], "lo", "hi", "t", 25, lo_closed=lo_closed).select("id", "pid")
        low = (pts.t >= iv.lo) if lo_closed else (pts.t > iv.lo)
        want = iv.join(pts, (iv.k == pts.k) & low & (pts.t <= iv.hi)).select("id", "pid")
        assert sorted(got.collect()) == sorted(want.collect())


def test_linear_fill_across_blocks(spark):
    vals = [None, 1.0, None, None, None, None, None, 7.0, None, None]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)], "k long, pos long, v double")
    got = [r["v"] for r in linear_fill(df, ["k"], "pos", "v", 3).orderBy("pos").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 7.0, 7.0]


def _filtfilt_direct(x, b, a, pad=PAD_ROWS):
    """Forward-backward direct-form recursion started in steady state (long constant prefix)."""

    def lfilter(sig):
        y = np.zeros(len(sig))
        for n in range(len(sig)):
            acc = sum(b[k] * sig[n - k] for k in range(len(b)) if n - k >= 0)
            acc -= sum(a[k] * y[n - k] for k in range(1, len(a)) if n - k >= 0)
            y[n] = acc
        return y

    ext = np.concatenate([2 * x[0] - x[pad:0:-1], x, 2 * x[-1] - x[-2 : -pad - 2 : -1]])
    warm = 4000
    fwd = lfilter(np.concatenate([np.full(warm, ext[0]), ext]))[warm:]
    rev = fwd[::-1]
    back = lfilter(np.concatenate([np.full(warm, rev[0]), rev]))[warm:]
    return back[::-1][pad:-pad]


def _acc_frame(spark, n, seed=1):
    rng = np.random.default_rng(seed)
    x = np.cumsum(rng.normal(size=n))
    pdf = pd.DataFrame(
        {
            "subject_id": 1,
            "ts": [BASE + dt.timedelta(microseconds=31250 * i) for i in range(n)],
            "x": x,
            "y": np.sin(np.arange(n) / 7.0),
            "z": np.full(n, 9.81),
        }
    )
    return spark.createDataFrame(pdf, "subject_id long, ts timestamp_ntz, x double, y double, z double"), pdf


def test_zero_phase_filter_matches_direct_recursion_and_chunking(spark):
    n = 3000
    df, pdf = _acc_frame(spark, n)
    whole = highpass_zero_phase(df).orderBy("ts").toPandas()
    chunked = highpass_zero_phase(df, chunk_rows=1200).orderBy("ts").toPandas()
    b, a = butter_highpass()
    ref = _filtfilt_direct(pdf["x"].to_numpy(), b, a)
    assert np.max(np.abs(whole["x"].to_numpy() - ref)) < 1e-8
    assert np.max(np.abs(whole["x"] - chunked["x"])) < 1e-9
    assert np.max(np.abs(chunked["z"])) < 1e-9


def test_zero_phase_filter_short_series_is_null(spark):
    df, _ = _acc_frame(spark, PAD_ROWS)
    assert highpass_zero_phase(df).where(F.col("x").isNotNull()).count() == 0


def _worn_in_sessions(spark):
    """Made-up samples: a subject with gaps, a thin stretch, null axes and rows uploaded twice, and a subject with too few rows."""
    _, pdf = _acc_frame(spark, 6000, seed=4)
    at = np.arange(6000)
    pdf["ts"] = [BASE + dt.timedelta(microseconds=int(31250 * i + 5e9 * (i // 1500) + 7e6 * max(0, min(i, 3100) - 3000))) for i in at]
    pdf.loc[at % 997 == 5, "y"] = None
    short = pdf.head(PAD_ROWS).assign(subject_id=2)
    rows = pd.concat([pdf, pdf.iloc[1000:2500], short]).astype({"y": object}).replace({np.nan: None})
    return spark.createDataFrame(rows, "subject_id long, ts timestamp_ntz, x double, y double, z double")


def test_filter_across_gaps_and_copies_is_the_same_for_any_chunks(spark):
    df = _worn_in_sessions(spark)
    order = ["subject_id", "ts"]
    whole = highpass_zero_phase(df.dropDuplicates(order)).orderBy(*order).toPandas()
    chunked = highpass_zero_phase(df, chunk_rows=1200, drop_repeats=True).orderBy(*order).toPandas()
    clean = df.dropna().dropDuplicates(order).where("subject_id = 1").orderBy("ts").toPandas()
    b, a = butter_highpass()
    assert whole[order].equals(chunked[order])
    assert np.nanmax(np.abs(whole["x"] - chunked["x"])) < 1e-9
    assert np.max(np.abs(chunked["x"].to_numpy()[: len(clean)] - _filtfilt_direct(clean["x"].to_numpy(), b, a))) < 1e-8


def test_movement_per_second_sums_the_filtered_rows(spark):
    df = _worn_in_sessions(spark)
    rows = highpass_zero_phase(df, drop_repeats=True).select("subject_id", "ts", magnitude(F.col("x"), F.col("y"), F.col("z")).alias("v"))
    want = second_bins(rows, ["subject_id"], "ts", "v").orderBy("subject_id", "sec").toPandas()
    got = movement_bins(df, chunk_rows=1200, drop_repeats=True).orderBy("subject_id", "sec").toPandas()
    pd.testing.assert_frame_equal(got, want, rtol=1e-8, atol=1e-9)


def test_filter_takes_samples_in_any_order(spark):
    df = _worn_in_sessions(spark)
    order = ["subject_id", "ts"]
    want = highpass_zero_phase(df, drop_repeats=True).orderBy(*order).toPandas()
    mixed = df.repartition(3, F.hash("ts")).sortWithinPartitions(F.hash("ts", "subject_id"))
    pd.testing.assert_frame_equal(highpass_zero_phase(mixed, chunk_rows=1200, drop_repeats=True).orderBy(*order).toPandas(), want, atol=1e-9)


def test_samples_are_sorted_only_inside_their_chunk(spark):
    plan = highpass_zero_phase(_worn_in_sessions(spark), drop_repeats=True)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortMergeJoin" not in plan


def test_repeated_samples_count_once_per_second(spark):
    times = [(1, BASE + dt.timedelta(milliseconds=250 * i), float(i % 3)) for i in range(40)]
    df = spark.createDataFrame(times + times[5:20], "subject_id long, ts timestamp_ntz, value double")
    got = second_bins(df, ["subject_id"], "ts", "value", drop_repeats=True)
    assert sorted(got.collect()) == sorted(second_bins(df.distinct(), ["subject_id"], "ts", "value").collect())


def test_packed_signal_has_the_same_seconds(spark):
    values = [0.5, 1.25, None, float("nan"), 1.25, -3.0, 0.5]
    rows = [(s, BASE + dt.timedelta(milliseconds=250 * i * s), values[i * s % 7]) for s in (1, 2) for i in range(9000)]
    again = [(s, ts, 7.0) for s, ts, _ in rows[10:20]]
    df = spark.createDataFrame(rows + rows[3000:12000] + again, "subject_id long, ts timestamp_ntz, value double").repartition(3)
    order = ["subject_id", "sec"]
    want = second_bins(df, ["subject_id"], "ts", "value", drop_repeats=True).where("n > 0").orderBy(*order).toPandas()
    pd.testing.assert_frame_equal(signal_bins(df).orderBy(*order).toPandas(), want)


def test_long_series_are_filtered_in_blocks():
    b, a = butter_highpass()
    h, x = impulse_response(b, a), np.random.default_rng(3).normal(size=3 * CONV_BLOCK)
    for n in (1, 2, CONV_BLOCK - len(h) + 1, CONV_BLOCK, len(x)):
        assert np.max(np.abs(_conv(h, x[:n]) - np.convolve(h, x[:n])[:n])) < 1e-9
    x[100] = np.nan
    assert np.isfinite(_conv(h, x)[CONV_BLOCK:]).all()


def test_a_text_is_parsed_once_for_its_time(spark):
    df = spark.createDataFrame([("2024-02-29 23:59:59",), ("2023-02-29 00:00:00",), ("2024-01-01 24:00:00",), (" 2024-01-01 00:00:00",)], "t string")
    found = df.select(to_micros(parse_iso("t", sep=" ")).alias("us"))
    assert [r["us"] for r in found.collect()] == [1709251199000000, None, None, None]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_recursive_filter_chunked_matches_loop(spark):
    n = 2500
    df, pdf = _acc_frame(spark, n, seed=3)
    got = highpass_recursive(df, chunk_rows=700).orderBy("ts").toPandas()["x"].to_numpy()
    r = np.exp(-2 * np.pi * 0.5 / 32)
    x = pdf["x"].to_numpy()
    y = np.zeros(n)
    for i in range(1, n):
        y[i] = (1 + r) / 2 * (x[i - 1] - x[i]) + r * y[i - 1]
    assert np.max(np.abs(got - y)) < 1e-9


def test_min_norm_fit_matches_lstsq(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(40, 3))
    X[:, 2] = X[:, 0] * 2  # collinear on purpose
    y = 3 + X @ np.array([1.0, -2.0, 0.5]) + rng.normal(scale=0.1, size=40)
    pdf = pd.DataFrame({"k": 1, "a": X[:, 0], "b": X[:, 1], "c": X[:, 2], "y": y})
    coefs = fit_centred_min_norm(spark.createDataFrame(pdf), ["k"], ["a", "b", "c"], "y")
    got = {r["term"]: r["estimate"] for r in coefs.collect()}
    Xc = X - X.mean(axis=0)
    beta = np.linalg.lstsq(Xc, y - y.mean(), rcond=None)[0]
    assert np.allclose([got["a"], got["b"], got["c"]], beta, atol=1e-8)
    assert got["intercept"] == pytest.approx(y.mean() - X.mean(axis=0) @ beta)


def test_logistic_gradient_is_zero_at_fit():
    rng = np.random.default_rng(7)
    x = rng.normal(size=200)
    y = (rng.random(200) < 1 / (1 + np.exp(-(0.5 + 1.5 * x)))).astype(float)
    X = np.column_stack([np.ones(200), x])
    beta = newton_logistic(X, y)
    p = 1 / (1 + np.exp(-(X @ beta)))
    assert np.max(np.abs(X.T @ (y - p))) < 1e-8


def test_logistic_separable_or_one_class_has_no_estimate():
    X = np.column_stack([np.ones(6), np.arange(6.0)])
    assert newton_logistic(X, np.array([0, 0, 0, 1, 1, 1.0])) is None
    assert newton_logistic(X, np.ones(6)) is None


def test_roc_and_youden(spark):
    rows = [(0, 0.9, True), (0, 0.8, False), (0, 0.7, True), (0, 0.2, False)]
    scored = spark.createDataFrame(rows, "model int, p double, y boolean")
    roc = {r["threshold"]: (r["tp"], r["fp"]) for r in roc_points(scored).collect()}
    assert roc == {0.9: (1, 0), 0.8: (1, 1), 0.7: (2, 1), 0.2: (2, 2)}
    best = youden(roc_points(scored)).collect()[0]
    assert best["threshold"] == 0.9 and best["j"] == pytest.approx(0.5)
    assert auc(scored).collect()[0]["auc"] == pytest.approx(0.75)


def test_roc_auc_match_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    p = np.round(rng.random(300), 2)
    y = rng.random(300) < p
    scored = spark.createDataFrame(pd.DataFrame({"model": 1, "p": p, "y": y}))
    got = {r["threshold"]: (r["tp"], r["fp"]) for r in roc_points(scored).collect()}
    for t in np.unique(p):
        assert got[float(t)] == (int(np.sum(y & (p >= t))), int(np.sum(~y & (p >= t))))
    pts = sorted(((got[t][1] / np.sum(~y), got[t][0] / np.sum(y)) for t in got))
    xs, ys = zip(*([(0.0, 0.0)] + pts + [(1.0, 1.0)]))
    assert auc(scored).collect()[0]["auc"] == pytest.approx(np.trapezoid(ys, xs))


@pytest.mark.parametrize("last_rows", [1, 10, 300, 1184])
def test_zero_phase_filter_does_not_depend_on_the_last_chunks_size(spark, last_rows):
    n = 2 * 1300 + last_rows
    rng = np.random.default_rng(last_rows)
    pdf = pd.DataFrame({"subject_id": 1, "ts": pd.date_range("2024-01-08", periods=n, freq="31250us")})
    for axis in "xyz":
        pdf[axis] = rng.normal(size=n).cumsum()
    df = spark.createDataFrame(pdf, "subject_id long, ts timestamp_ntz, x double, y double, z double")
    whole = highpass_zero_phase(df).orderBy("ts").toPandas()
    chunked = highpass_zero_phase(df, chunk_rows=1300).orderBy("ts").toPandas()
    assert np.abs(whole[["x", "y", "z"]].to_numpy() - chunked[["x", "y", "z"]].to_numpy()).max() < 1e-9


def test_forecast_keeps_a_row_for_orders_a_series_is_too_short_for(spark):
    values = [100.0, 104.0, 101.0, 107.0, 103.0, 108.0, 102.0, 105.0]
    rows = [(s, pd.Timestamp("2024-01-08") + pd.Timedelta(minutes=5 * i), v) for s, n in ((1, 3), (2, 8)) for i, v in enumerate(values[:n])]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["subject_id", "ts", "glucose"]), "subject_id long, ts timestamp_ntz, glucose double")
    found = arima_fit_forecast(df, steps=2).collect()
    missing = [tuple(r) for r in found if r["value"] is None]
    assert sorted(missing) == [(s, o, None, None, None, None, None) for s, o in ((1, "(1,0,0)"), (1, "(4,1,2)"), (2, "(4,1,2)"))]
    assert [r["step"] for r in found if r["kind"] == "forecast"] == [9, 10]


def test_order_search_finds_no_lags_in_noise_and_one_in_an_ar1(spark):
    rng = np.random.default_rng(3)
    rows = []
    for subject in range(20):
        value, ar = 0.0, 0.5 if subject % 2 else 0.0
        for i in range(400):
            value = ar * value + rng.normal()
            rows.append((subject, pd.Timestamp("2024-01-08") + pd.Timedelta(minutes=5 * i), 100 + value))
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["subject_id", "ts", "glucose"]), "subject_id long, ts timestamp_ntz, glucose double")
    found = {r["subject_id"]: (r["p"], r["q"]) for r in arima_order_search(df).collect()}
    assert sum(found[s] == (0, 0) for s in range(0, 20, 2)) >= 6
    assert sum(found[s][0] >= 1 for s in range(1, 20, 2)) >= 8
    assert sum(found[s] == (1, 0) for s in range(1, 20, 2)) >= 5
