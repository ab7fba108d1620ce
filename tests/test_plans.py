"""Physical plans: no Python UDFs, equi-joins for matching, one shuffle for outcomes."""

import re

import pytest

from podtrail.operators import runs
from podtrail.plans import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


SAMPLE = ["run_outcomes", "match_pods", "plan_submissions", "phase_transitions", "state_at_deletion", "concurrent_runs",
          "with_fatal_waiting", "run_request_asof", "retry_sessions", "ingest_pod_records"]


@pytest.mark.parametrize("name", SAMPLE)
def test_no_python_udfs(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_match_is_an_equi_join(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(catalog.match_pods(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_run_outcomes_has_one_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(catalog.run_outcomes(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "pod_observations" in plan


@pytest.mark.parametrize("name", [
    "failure_causes_job",
    "hung_runs",
    "time_to_recovery",
    "observation_quality_report",
    "outcomes_by_application",
    "top_failing_applications",
])
def test_readings_are_aggregated_without_a_sort(spark, sf0001, name, monkeypatch):
    # Nothing is stored on the way, so the plan reaches down to the readings.
    monkeypatch.setattr(runs, "materialized", lambda df: df)
    monkeypatch.setattr(catalog, "_written", lambda spark, name, report, *partition_by: report)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(catalog, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert re.findall(r"(\w+)Aggregate\(", plan.split("FileScan")[0])[-1] == "Hash"
