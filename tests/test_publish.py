"""Publishing tables and reading per-subject sensor CSV files (written here from small made-up rows)."""

from __future__ import annotations

import os
import tempfile

from glycoflow.plans import ingest
from glycoflow.plans.publish import publish
from glycoflow.sources.wrist import read_sensor_csv
from tests.compare import assert_same_rows


def test_publish_round_trip(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = f"{data_root}/sf0.001"
    paths = publish(spark, folder, out, ["clean_glucose", "food_quarantine"])
    back = spark.read.parquet(paths[0]).select("subject_id", "ts", "glucose")
    want = ingest.ingest_cgm_export_job(spark, folder)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()])
    publish(spark, folder, out, ["clean_glucose"])
    assert spark.read.parquet(paths[0]).count() == want.count()


def test_published_food_items_leave_out_quarantined_rows(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = f"{data_root}/sf0.01"
    paths = publish(spark, folder, out, ["clean_food_items", "food_quarantine", "food_gi"])
    accepted, held, _ = ({(r["subject_id"], r["row_no"]) for r in spark.read.parquet(p).select("subject_id", "row_no").collect()} for p in paths)
    every = {(r["subject_id"], r["row_no"]) for r in ingest.clean_food_log_job(spark, folder).collect()}
    assert held & every and accepted == every - held


def test_sensor_csv_subject_from_path(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for sid, rows in {"001": ["2024-01-01 00:00:00,36.1", "2024-01-01 00:00:00.25,36.2"], "014": ["2024-01-02 10:00:00,35.0"]}.items():
        os.makedirs(f"{root}/{sid}")
        with open(f"{root}/{sid}/TEMP_{sid}.csv", "w") as fh:
            fh.write("datetime, temp\n" + "\n".join(rows) + "\n")
    got = sorted((r["subject_id"], r["row_no"], r["temp"]) for r in read_sensor_csv(spark, root, "TEMP").collect())
    assert got == [(1, 1, 36.1), (1, 2, 36.2), (14, 1, 35.0)]


def test_food_diary_layouts_read_into_one_schema(spark):
    # Diary lines made up for the test, one file per layout.
    from glycoflow.sources.food import FOOD_LOG_SCHEMA, read_food_csv

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        ("time", "001"): "date,time,time_begin,time_end,logged_food,amount,unit,searched_food,calorie,total_carb,"
        "dietary_fiber,sugar,protein,total_fat\n"
        '2024-01-01,08:03:00,2024-01-01 08:00:00,08:20:00,"oats, rolled",1,cup, oats ,150,27,4,1,5,3\n',
        ("time_of_day", "007"): "date,time_of_day,time_begin,time_end,logged_food,amount,unit,searched_food,calorie,"
        "total_carb,dietary_fiber,sugar,protein,total_fat\n"
        "2023-08-04,12:00:00,2023-08-04 11:55:00,,rice,1/2,cup,rice,100,22,,0,2,0\n",
        ("short", "003"): "2024-01-01,07:00:00,2024-01-01 07:00:00,toast,1,slice,toast,80,15,1,3\n"
        "2024-01-01,07:00:00,2024-01-01 07:00:00,jam,1,tbsp,jam,50,13,12,0\n",
    }
    frames = []
    for (layout, sid), text in files.items():
        os.makedirs(f"{root}/{layout}/{sid}")
        with open(f"{root}/{layout}/{sid}/Food_Log_{sid}.csv", "w") as fh:
            fh.write(text)
        frames.append(read_food_csv(spark, f"{root}/{layout}/*/*.csv", layout, header=(layout != "short")))
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in FOOD_LOG_SCHEMA]
    rows = {(r["subject_id"], r["row_no"]): r for r in out.collect()}
    assert set(rows) == {(1, 1), (7, 1), (3, 1), (3, 2)}
    assert rows[(1, 1)]["logged_food"] == "oats, rolled" and rows[(1, 1)]["searched_food"] == " oats "
    assert rows[(7, 1)]["time_of_day"] == "12:00:00" and rows[(7, 1)]["time"] is None
    assert rows[(3, 2)]["logged_food"] == "jam" and rows[(3, 2)]["total_fat"] is None and rows[(3, 2)]["time_end"] is None
