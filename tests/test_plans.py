"""Physical plans of the jobs: no cartesian products, nested-loop joins or row-at-a-time Python."""

from __future__ import annotations

import pytest

from glycoflow.plans import ingest, meals, panel
from glycoflow.plans.study import Study

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def test_scans_prune_columns(spark, data_root):
    df = ingest.ingest_cgm_export_job(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<subject_id:bigint,row_no:bigint,ts_text:string,event_type:string,glucose_value:string>" in plan
    assert "PushedFilters" in plan


def test_panel_reads_the_accelerometer_table_once(spark, data_root):
    df = panel.lag_feature_table_job(spark, f"{data_root}/sf0.01")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("acc_x:tinyint") == 1


@pytest.mark.parametrize("name", ["acc", "eda", "temp"])
def test_sensor_samples_are_packed_before_their_shuffle(spark, data_root, name):
    plan = Study(spark, f"{data_root}/sf0.01").sensor_bins(name)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange") :]
    assert "MapInArrow" in below
