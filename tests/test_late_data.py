"""Alerts and stored meal responses under late, repeated and corrected rows, against a plain computation over everything.

All readings and meals are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from types import SimpleNamespace

from glycoflow.plans.study import Study
from glycoflow.plans.upkeep import MealResponses, response_changes
from glycoflow.session import materialize, new_work_dir
from glycoflow.streaming import alerts as streaming

BASE = dt.datetime(2024, 1, 8, 20, 0, 0)
LINE = "subject_id long, row_no long, ts_text string, event_type string, glucose_value string"


def at(minutes):
    return BASE + dt.timedelta(minutes=minutes)


def made_up(seed, minutes=2000):
    """Export lines with repeated times, where the lowest line counts, and the meal times of three subjects."""
    rng = random.Random(seed)
    lines = [(s, 13 + i, at(rng.randrange(0, minutes, 5)), rng.choice(["90", "120", "179.9", "180", "250", " HIGH", "Low"])) for s in (1, 2, 3) for i in range(150)]
    meals = [(s, at(rng.randrange(0, minutes, 7))) for s in (1, 2, 3) for _ in range(12)]
    return rng, lines, meals


def readings(lines):
    found = {}
    for s, row, ts, value in sorted(lines, key=lambda r: r[1]):
        found.setdefault((s, ts), value.strip().lower())
    return found


def number(value):
    return None if value in ("low", "high") else float(value)


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_do_not_depend_on_arrival(spark, seed):
    rng, lines, meals = made_up(seed)
    expected = set()
    known = readings(lines)
    for s, t in set(meals):
        t_fixed = t + dt.timedelta(days=150) if s == 2 else t
        high = [(ts, number(v)) for (o, ts), v in known.items() if o == s and t_fixed <= ts <= t_fixed + dt.timedelta(hours=2) and (v == "high" or (number(v) or 0) >= 180)]
        if high:
            expected.add((s, t_fixed, *min(high, key=lambda h: h[0])))
    rng.shuffle(lines)
    rng.shuffle(meals)
    work = new_work_dir(spark, "alerts")
    text = "%Y-%m-%d %H:%M:%S"
    subjects = spark.createDataFrame([(1, 0), (2, 150)], "subject_id long, food_clock_offset_days int")
    for part in range(4):  # each part is a start of its own, which goes on where the last one stopped
        own = [(s, row, ts.strftime(text.replace(" ", "T")), "EGV", v) for s, row, ts, v in lines[part::4]]
        spark.createDataFrame([*own, own[0], (1, 5, own[0][2], "EGV", "300"), (1, 900, "soon", "EGV", "300")], LINE).coalesce(1).write.mode("append").parquet(f"{work}/in/export")
        fed = [(s, t.strftime(text)) for s, t in meals[part::4]]
        spark.createDataFrame([*fed, fed[0], (1, "NaN")], "subject_id long, time_begin string").coalesce(1).write.mode("append").parquet(f"{work}/in/food")
        table = streaming.MealAlerts(f"{work}/out")
        streaming.run_alert_stream(
            table,
            streaming.read_files(spark, f"{work}/in/export", LINE, 1),
            streaming.read_files(spark, f"{work}/in/food", streaming.FOOD_TIMES_SCHEMA, 1),
            subjects,
            f"{work}/checkpoint",
        )
    found = [tuple(r) for r in table.current(spark).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def responses(lines, meals):
    known, result = readings(lines), {}
    for s, t in set(meals):
        if all(o != s or u == t or abs(u - t) >= dt.timedelta(hours=2) for o, u in meals):
            own = sorted((ts, number(v)) for (o, ts), v in known.items() if o == s and t <= ts <= t + dt.timedelta(hours=2) and number(v) is not None)
            result[s, t] = (meals.count((s, t)), own[0][1] if own else None, max((g for _, g in own), default=None))
    return result


def test_stored_responses_follow_late_rows(spark):
    rng, lines, meals = made_up(3, minutes=2500)
    rng.shuffle(lines)
    rng.shuffle(meals)

    def study(lines, meals):
        own = Study(spark, "/nowhere")
        text = [(s, row, ts.strftime("%Y-%m-%dT%H:%M:%S"), "EGV", v) for s, row, ts, v in lines]
        own.raw = SimpleNamespace(cgm_export=spark.createDataFrame(text, LINE))
        own.__dict__["meals"] = spark.createDataFrame(meals, "subject_id long, time_begin timestamp_ntz").groupBy("subject_id", "time_begin").count().withColumnRenamed("count", "items")
        return own

    first_lines, first_meals = lines[: len(lines) * 2 // 3], meals[: len(meals) * 2 // 3]
    late_lines, late_meals = lines[len(first_lines) :], meals[len(first_meals) :]
    table = MealResponses(new_work_dir(spark, "responses"))
    table.create(study(first_lines, first_meals))
    before = materialize(table.current(spark))
    old, new = responses(first_lines, first_meals), responses(lines, meals)
    assert {(r[0], r[1]): tuple(r)[2:] for r in before.collect()} == old
    late = spark.createDataFrame([(s, ts) for s, _, ts, _ in late_lines], "subject_id long, ts timestamp_ntz"), spark.createDataFrame(late_meals, "subject_id long, time_begin timestamp_ntz")
    written = table.refresh(study(lines, meals), *late, 1)
    assert {(r["subject_id"], r["time_begin"]) for r in written.collect()} == {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    after = table.current(spark)
    assert {(r[0], r[1]): tuple(r)[2:] for r in after.collect()} == new
    changes = {(r["subject_id"], r["time_begin"]): r["change"] for r in response_changes(before, after).collect()}
    assert changes == {k: "new" if k not in old else "removed" if k not in new else "same" if old[k] == new[k] else "changed" for k in old.keys() | new.keys()}
    assert set(changes.values()) == {"new", "removed", "same", "changed"}
    assert table.refresh(study(lines, meals), *late, 2).isEmpty()
