"""The event log of a run: events of one moment keep their order, and copies, other runs and missing times give no event."""

import datetime as dt

from podtrail.operators.event_log import run_event_log
from podtrail.schemas import POD_DELETIONS, POD_LIFETIMES, POD_OBSERVATIONS, RUN_REQUESTS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in given], schema)


def test_events_in_order(spark):
    def seen(obs_id, seconds, phase):
        return {"obs_id": obs_id, "run_id": 1, "wait_started_at": T0, "observed_at": at(seconds), "ingested_at": at(seconds), "namespace": "ns", "name": "app", "phase": phase}

    obs = rows(spark, POD_OBSERVATIONS, seen(1, 0, "Pending"), seen(2, 4000, None), seen(2, 4000, None), seen(3, 4000, "Succeeded"), seen(4, 8000, "Succeeded"))
    requests = rows(spark, RUN_REQUESTS, {"request_id": 7, "namespace": "ns", "application_name": "app", "submitted_at": T0})
    pods = rows(spark, POD_LIFETIMES, {"run_id": 1, "created_at": T0}, {"run_id": 2, "created_at": T0, "deleted_at": T0})
    calls = rows(
        spark, POD_DELETIONS,
        {"call_id": 9, "run_id": 1, "requested_at": at(4000), "status_code": 404}, {"call_id": 8, "run_id": 1, "requested_at": at(4000), "status_code": 500},
        {"call_id": 7, "requested_at": at(1), "status_code": 200},
    )
    log = run_event_log(obs, requests, pods, calls).orderBy("run_id", "seq").collect()
    # The reading without a phase comes long after the wait began, but it shows that the pod is no longer pending.
    assert [(r["seq"], r["event"], r["detail"]) for r in log] == [
        (1, "SUBMITTED", "7"), (2, "CREATED", None), (3, "WAITING", None), (4, "PHASE", "Pending"), (5, "PHASE", None), (6, "PHASE", "Succeeded"),
        (7, "DECIDED", "SUCCEEDED"), (8, "DELETE_CALL", "500"), (9, "DELETE_CALL", "404"),
    ]
    assert {r["run_id"] for r in log} == {1} and log[-1]["at"] == log[4]["at"]
