"""Hand-worked boundary cases, on small rows built here."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycoflow.functions.time import round_time
from glycoflow.functions.units import counts_to_ms2
from glycoflow.operators.events import isolated_meals, meal_totals, window_glucose_stats
from glycoflow.operators.filters import butter_highpass, first_order_response, recursive_highpass
from glycoflow.operators.intervals import right_closed_stats, second_bins
from glycoflow.plans.panel import anchor_intervals, chronological_split, contiguous_folds, expanding_folds
from glycoflow.plans.profiling import glucose_percentiles, glucose_range_histogram
from glycoflow.sources.food import clean_food_log
from glycoflow.sources.wrist import hr_series


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


ITEM_SCHEMA = (
    "subject_id long, time_begin timestamp_ntz, calorie double, total_carb double, dietary_fiber double, "
    "sugar double, protein double, total_fat double, gi int, gl double"
)


def test_meal_totals_sum_and_mean(spark):
    items = spark.createDataFrame(
        [
            (1, T("2024-01-01 08:00:00"), 100.0, 30.0, None, None, None, None, 28, 30 * 28 * 0.01),
            (1, T("2024-01-01 08:00:00"), 50.0, 10.0, None, None, None, None, 62, 10 * 62 * 0.01),
        ],
        ITEM_SCHEMA,
    )
    r = meal_totals(items).collect()[0]
    assert r["items"] == 2 and r["total_carb"] == 40.0 and r["gi"] == 45.0
    assert r["gl"] == pytest.approx(14.6) and r["total_fat"] == 0.0


def test_isolation_is_open_at_both_ends(spark):
    times = ["08:00:00", "10:00:00", "13:00:00", "14:59:00"]
    meals = spark.createDataFrame([(1, T(f"2024-01-01 {t}")) for t in times], "subject_id long, time_begin timestamp_ntz")
    kept = sorted(r["time_begin"].strftime("%H:%M") for r in isolated_meals(meals, 2.0).collect())
    assert kept == ["08:00", "10:00"]


def _readings(spark, rows):
    return spark.createDataFrame(
        [(1, T(t), g) for t, g in rows], "subject_id long, ts timestamp_ntz, glucose double"
    )


def _window(spark, start, hours):
    lo = int(T(start).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    return spark.createDataFrame(
        [(1, T(start), lo, lo + int(hours * 3_600_000_000))], "subject_id long, time_begin timestamp_ntz, lo long, hi long"
    )


def test_window_stats_start_at_first_reading_inside(spark):
    readings = _readings(
        spark,
        [("2024-01-01 07:58:00", 90.0), ("2024-01-01 08:03:00", 100.0), ("2024-01-01 09:00:00", 150.0),
         ("2024-01-01 10:00:00", 180.0), ("2024-01-01 10:01:00", 200.0)],
    )
    r = window_glucose_stats(_window(spark, "2024-01-01 08:00:00", 2), readings, "lo", "hi").collect()[0]
    assert (r["first_glucose"], r["max_glucose"], r["readings"]) == (100.0, 180.0, 3)


def test_right_closed_alignment_bins(spark):
    anchors = _readings(spark, [("2024-01-01 08:00:00", 1.0), ("2024-01-01 08:05:00", 1.0), ("2024-01-01 08:20:00", 1.0)])
    samples = spark.createDataFrame(
        [(1, T(f"2024-01-01 {t}"), v) for t, v in
         [("07:55:00", 1.0), ("08:00:00", 2.0), ("08:06:00", 3.0), ("08:20:00", 5.0), ("08:21:00", 9.0)]],
        "subject_id long, ts timestamp_ntz, value double",
    )
    a = anchor_intervals(anchors)
    st = right_closed_stats(a, second_bins(samples, ["subject_id"], "ts", "value"), ["subject_id"], ["subject_id", "ts"], "_lo", "_hi")
    means = {r["ts"].strftime("%H:%M"): r["s"] / r["n"] for r in st.collect()}
    assert means == {"08:00": 2.0, "08:20": 4.0}


def test_null_meal_end_takes_earliest_end_of_meal(spark):
    food = spark.createDataFrame(
        [
            (1, 1, "2024-01-01", "2024-01-01 08:00:00", None, "a"),
            (1, 2, "2024-01-01", "2024-01-01 08:00:00", "08:30:00", "b"),
            (1, 3, "2024-01-01", "2024-01-01 08:00:00", "08:20:00", "c"),
        ],
        "subject_id long, row_no long, date string, time_begin string, time_end string, searched_food string",
    )
    for c in ["logged_food", "amount", "unit"]:
        food = food.withColumn(c, F.lit(None).cast("string"))
    for c in ["calorie", "total_carb", "dietary_fiber", "sugar", "protein", "total_fat"]:
        food = food.withColumn(c, F.lit(None).cast("double"))
    lookup = spark.createDataFrame([], "subject_id long, row_no long, time_begin string, gi_food string, gi int")
    subjects = spark.createDataFrame([(1, "F", 5.0, 0)], "subject_id long, gender string, hba1c double, food_clock_offset_days int")
    ends = {r["row_no"]: r["time_end"].strftime("%H:%M") for r in clean_food_log(food, lookup, subjects).collect()}
    assert ends == {1: "08:20", 2: "08:30", 3: "08:20"}


def test_minute_only_heart_rate_times_are_spread(spark):
    rows = [(1, i + 1, s, 60.0 + i) for i, s in enumerate(["2/13/24 15:29"] * 3 + ["2/13/24 15:30"] * 2)]
    hr = spark.createDataFrame(rows, "subject_id long, row_no long, datetime string, hr double")
    got = [r["ts"].strftime("%H:%M:%S") for r in hr_series(hr).orderBy("row_no").collect()]
    assert got == ["15:29:00", "15:29:20", "15:29:40", "15:30:00", "15:30:00"]


def test_heart_rate_nulls_filled_by_position(spark):
    vals = [None, 60.0, None, None, 66.0, None]
    rows = [(1, i + 1, f"2/13/24 15:{29 + i:02d}", v) for i, v in enumerate(vals)]
    hr = spark.createDataFrame(rows, "subject_id long, row_no long, datetime string, hr double")
    got = [r["hr"] for r in hr_series(hr).orderBy("row_no").collect()]
    assert got == [None, 60.0, 62.0, 64.0, 66.0, 66.0]


def test_round_to_five_minutes_halves_to_even(spark):
    df = spark.createDataFrame([(T("2024-01-01 00:02:30"),), (T("2024-01-01 00:07:30"),)], "ts timestamp_ntz")
    got = [r[0].strftime("%H:%M") for r in df.select(round_time("ts", 300)).collect()]
    assert got == ["00:00", "00:10"]


def test_count_scaling(spark):
    v = spark.range(1).select(counts_to_ms2(F.lit(127))).collect()[0][0]
    assert v == pytest.approx(19.62)


def _study(spark, values):
    g = spark.createDataFrame(
        [(1, T("2024-01-01 00:00:00") + dt.timedelta(minutes=5 * i), v) for i, v in enumerate(values)],
        "subject_id long, ts timestamp_ntz, glucose double",
    )
    return SimpleNamespace(spark=spark, glucose=g, readings=g.where(F.col("glucose").isNotNull()))


def test_percentiles_interpolate(spark):
    r = glucose_percentiles(_study(spark, [float(v) for v in range(1, 11)])).collect()[0]
    assert r["p5"] == pytest.approx(1.45) and r["p95"] == pytest.approx(9.55)


def test_histogram_bins_are_right_closed(spark):
    rows = {r["lo"]: r for r in glucose_range_histogram(_study(spark, [60.0, 70.0, 71.0, 250.0])).collect()}
    assert len(rows) == 15
    assert [rows[lo]["n"] for lo in (0, 60, 70)] == [1, 1, 1]
    assert rows[0]["share"] == pytest.approx(1 / 3)


def _panel(spark, n):
    return spark.createDataFrame([(1, i, n) for i in range(1, n + 1)], "subject_id long, pos long, n long")


def test_chronological_split_takes_ceiling(spark):
    rows = chronological_split(_panel(spark, 11), 0.2).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in rows} == {"train": 8, "test": 3}


def test_contiguous_fold_sizes(spark):
    rows = contiguous_folds(_panel(spark, 13), 5).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in rows] == [3, 3, 3, 2, 2]


def test_expanding_fold_sizes(spark):
    d = expanding_folds(_panel(spark, 13), 5)
    train = d.where(F.col("role") == "train").groupBy("fold").count().orderBy("fold").collect()
    val = d.where(F.col("role") == "validation").groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in train] == [3, 5, 7, 9, 11]
    assert [r["count"] for r in val] == [2] * 5


def test_butterworth_design():
    b, a = butter_highpass(0.5, 32.0)
    assert np.allclose(a, [1, -3.74350676, 5.2629038, -3.29294328, 0.77362822], atol=1e-7)
    assert np.allclose(b, 0.87956138 * np.array([1, -4, 6, -4, 1]), atol=1e-7)


def test_recursive_filter_example():
    r = np.exp(-2 * np.pi * 0.5 / 32)
    y = recursive_highpass(np.array([0.0, 1.0, 1.0]), r, first_order_response(r), True)
    assert np.allclose(y, [0, -0.953245, -0.864108], atol=1e-6)
