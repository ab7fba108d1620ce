"""One chronological log of everything known about each run, from submission to cleanup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.operators.linking import run_request_asof
from podtrail.operators.ordered import running_sums, time_bucket
from podtrail.operators.outcomes import run_facts
from podtrail.operators.readings import with_previous_reading
from podtrail.workspace import materialized

# Events of one moment are logged in this order.
EVENTS = ("SUBMITTED", "CREATED", "WAITING", "PHASE", "DECIDED", "DELETE_CALL", "GONE")
LOG_BUCKET_S = 3600.0


def _event(name: str, at: str, detail: Column | str | None = None) -> Column:
    text = F.lit(None) if detail is None else F.col(detail) if isinstance(detail, str) else detail
    return F.struct(F.col(at).alias("at"), F.lit(EVENTS.index(name)).alias("kind"), text.cast("string").alias("detail"))


def run_event_log(obs: DataFrame, requests: DataFrame, lifetimes: DataFrame, deletions: DataFrame, bucket_s: float = LOG_BUCKET_S) -> DataFrame:
    """(run_id, seq, at, event, detail): the events of every run with readings, numbered from 1 in the order of time.

    A run was SUBMITTED by the latest matching request before its wait (detail: request_id), its pod CREATED
    and GONE, its outcome WAITING and DECIDED (the outcome); PHASE is its first reading and each one in another
    phase than the one before (the phase); DELETE_CALL is a cleanup call for it (the answer's status code).
    Events without a time are left out. Numbers are counted within time buckets first, so a run with
    very many events is spread over tasks.
    """
    runs = materialized(run_facts(obs).select("run_id", "namespace", "name", "wait_started_at", "outcome", "decided_at"))
    ids = runs.select("run_id")
    asked = run_request_asof(runs, requests).select("run_id", F.lit(0).alias("id"), _event("SUBMITTED", "submitted_at", "request_id").alias("e"))
    own = runs.select("run_id", F.lit(0).alias("id"), F.explode(F.array(
        _event("WAITING", "wait_started_at"), _event("DECIDED", "decided_at", "outcome")
    )).alias("e"))
    pods = lifetimes.select("run_id", "created_at", "deleted_at").join(ids, "run_id", "left_semi").select(
        "run_id", F.lit(0).alias("id"), F.explode(F.array(_event("CREATED", "created_at"), _event("GONE", "deleted_at"))).alias("e")
    )
    readings = with_previous_reading(obs, "phase")
    phases = readings.where(F.col("prev").isNull() | ~F.col("prev.phase").eqNullSafe(F.col("phase"))).select(
        "run_id", F.col("obs_id").alias("id"), _event("PHASE", "observed_at", "phase").alias("e")
    )
    calls = deletions.select("run_id", "call_id", "requested_at", "status_code").join(ids, "run_id", "left_semi").select(
        "run_id", F.col("call_id").alias("id"), _event("DELETE_CALL", "requested_at", "status_code").alias("e")
    )
    events = asked.unionByName(own).unionByName(pods).unionByName(phases).unionByName(calls)
    # The numbering reads the events twice.
    events = materialized(events.select("run_id", "id", "e.*").where(F.col("at").isNotNull()))
    numbered = running_sums(events, ["run_id"], ["at", "kind", "id"], time_bucket("at", bucket_s), {"seq": F.lit(1).cast("long")})
    names = F.array(*[F.lit(name) for name in EVENTS])
    return numbered.select("run_id", "seq", "at", names[F.col("kind")].alias("event"), "detail")
