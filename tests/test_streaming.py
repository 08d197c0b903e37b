"""Streaming ingest across stops and restarts, on export lines and uploads made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

from glycoflow.plans.ingest import GlucoseTable
from glycoflow.sources.cgm import clean_glucose
from glycoflow.sources.wrist import acc_counts
from glycoflow.streaming import ingest as streaming
from tests.compare import assert_same_rows

BASE = dt.datetime(2024, 1, 8, 6, 0, 0)


def _lines(rows):
    """Export lines: (subject, row_no, ts_text, event_type, glucose_value)."""
    cols = ["subject_id", "row_no", "ts_text", "event_type", "event_subtype", "patient_info", "device_info",
            "source_device_id", "glucose_value", "transmitter_time", "transmitter_id"]
    data = [(s, r, t, e, None, None, None, None, g, None, None) for s, r, t, e, g in rows]
    return pd.DataFrame(data, columns=cols).astype({"subject_id": "int64", "row_no": "int64", "transmitter_time": "float64"})


def _write(spark, pdf, path):
    spark.createDataFrame(pdf, streaming.CGM_EXPORT_SCHEMA).coalesce(1).write.parquet(path)


def test_glucose_stream_survives_restart_and_late_lower_lines(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = lambda m: (BASE + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S")
    first = [(1, r, None, "FirstName", None) for r in range(1, 13)]
    first += [(1, 13, t(0), "EGV", "100"), (1, 14, t(5), "EGV", "Low"), (1, 15, t(10), "Calibration", "90"),
              (2, 13, t(0), "EGV", " 120 "), (2, 20, t(5), "EGV", "125")]
    second = [(1, 16, t(15), "EGV", "110"), (2, 14, t(5), "EGV", "124"), (2, 21, "bad time", "EGV", "1")]
    third = [(1, 16, t(15), "EGV", "110"), (1, 17, t(20), "EGV", "High")]
    _write(spark, _lines(first), f"{landing}/part=1")
    src = lambda: streaming.read_cgm_stream(spark, f"{landing}/*", max_files=1)
    streaming.run_cgm_stream(spark, src(), f"{work}/table", f"{work}/checkpoint")
    _write(spark, _lines(second), f"{landing}/part=2")
    _write(spark, _lines(third), f"{landing}/part=3")
    # Restart from the same checkpoint: only the new files are processed.
    streaming.run_cgm_stream(spark, src(), f"{work}/table", f"{work}/checkpoint")
    got = streaming.clean_glucose_table(spark, f"{work}/table").collect()
    allrows = spark.createDataFrame(_lines(first + second + third), streaming.CGM_EXPORT_SCHEMA)
    want = clean_glucose(allrows).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    by_key = {(r["subject_id"], r["ts"]): r["glucose"] for r in got}
    assert by_key[(2, BASE + dt.timedelta(minutes=5))] == 124.0  # the lower line arrived later and wins


def test_glucose_sink_replay_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink = streaming.glucose_sink(f"{work}/table")
    rows = spark.createDataFrame(
        [(1, BASE, 100.0, 13), (1, BASE + dt.timedelta(minutes=5), None, 14)],
        "subject_id long, ts timestamp_ntz, glucose double, row_no long",
    )
    sink.merge(rows, 0)
    once = sink.current(spark).collect()
    sink.merge(rows, 0)
    assert sorted(sink.current(spark).collect()) == sorted(once)


def test_acc_stream_keeps_each_time_once_across_batches(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ts = [BASE + dt.timedelta(microseconds=31250 * i) for i in range(40)]
    block = pd.DataFrame({"subject_id": 1, "datetime": ts, "acc_x": 1, "acc_y": -2, "acc_z": 64}).astype(
        {"acc_x": "int8", "acc_y": "int8", "acc_z": "int8"}
    )
    schema = streaming.WRIST_ACC_SCHEMA
    spark.createDataFrame(block.iloc[:30], schema).coalesce(1).write.parquet(f"{landing}/a")
    streaming.run_acc_stream(spark, streaming.read_acc_stream(spark, f"{landing}/*", 1), f"{work}/t", f"{work}/c")
    # The same block uploaded again, plus new rows, arrives after a restart.
    spark.createDataFrame(block.iloc[20:], schema).coalesce(1).write.parquet(f"{landing}/b")
    spark.createDataFrame(block.iloc[:10], schema).coalesce(1).write.parquet(f"{landing}/c")
    streaming.run_acc_stream(spark, streaming.read_acc_stream(spark, f"{landing}/*", 1), f"{work}/t", f"{work}/c")
    got = streaming.scaled_acc_table(spark, f"{work}/t").collect()
    want = acc_counts(spark.createDataFrame(block, schema)).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    assert os.path.isdir(f"{work}/t")


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _readings(spark, *rows):
    return spark.createDataFrame(list(rows), "subject_id long, ts timestamp_ntz, glucose double, row_no long")


def test_glucose_batch_leaves_other_files_alone_and_compaction_keeps_readings(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink = streaming.glucose_sink(f"{work}/table")
    assert sink.current(spark).count() == 0
    later = BASE + dt.timedelta(days=1)
    sink.merge(_readings(spark, (1, BASE, 100.0, 20), (1, later, 101.0, 21)), 0)
    before = _files(f"{work}/table")
    sink.merge(_readings(spark, (1, BASE, 90.0, 13), (2, BASE, None, 13)), 1)
    assert before < _files(f"{work}/table")
    want = [(1, BASE, 90.0, 13), (1, later, 101.0, 21), (2, BASE, None, 13)]
    assert sorted(map(tuple, sink.current(spark).collect())) == want
    compacted = sink.compact(spark, f"{work}/compacted")
    assert sorted(map(tuple, compacted.current(spark).collect())) == want
    compacted.merge(_readings(spark, (1, later, 80.0, 14)), 2)
    assert (1, later, 80.0, 14) in map(tuple, compacted.current(spark).collect())


def test_acc_batch_reads_only_its_own_dates(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink = streaming.acc_sink(f"{work}/table")
    schema = "subject_id long, ts timestamp_ntz, x double, y double, z double"
    later = BASE + dt.timedelta(days=1)
    sink.merge(spark.createDataFrame([(1, BASE, 1.0, 1.0, 1.0), (1, later, 1.0, 1.0, None)], schema), 0)
    read = sink.stored(spark, [later.date(), dt.date(2030, 1, 1)])
    assert [r["ts"] for r in read.collect()] == [later]
    assert all("date=2024-01-09" in f for f in read.inputFiles())
    again = spark.createDataFrame([(1, later, 1.0, 1.0, None), (2, later, 2.0, 2.0, 2.0)], schema)
    for _ in range(2):  # a batch that is run again leaves the same rows
        sink.merge(again, 1)
        assert sorted((r["subject_id"], r["ts"]) for r in sink.current(spark).collect()) == [(1, BASE), (1, later), (2, later)]


def test_glucose_table_names_the_batch_that_changed_a_reading(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = GlucoseTable(spark, f"{work}/table")
    t = [BASE + dt.timedelta(minutes=5 * i) for i in range(4)]
    table.create(_readings(spark, (1, t[0], 100.0, 0), (1, t[1], 100.0, 0), (1, t[2], None, 0)))
    table.merge(_readings(spark, (1, t[0], 100.0, 0), (1, t[1], 90.0, 0), (1, t[2], 95.0, 0), (1, t[3], None, 0)), 2)
    table.merge(_readings(spark, (1, t[1], 90.0, 0), (1, t[2], None, 0)), 3)
    got = sorted(tuple(r) for r in table.current().collect())
    assert got == [(1, t[0], 100.0, 1), (1, t[1], 90.0, 2), (1, t[2], None, 3), (1, t[3], None, 2)]
