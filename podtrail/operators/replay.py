"""Submissions replayed against the pods of their own moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podtrail.operators.intervals import holding
from podtrail.operators.readings import latest_reading
from podtrail.operators.reconcile import pods_of_label_sets, submission_action, with_label_set
from podtrail.schemas import TERMINAL_PHASES
from podtrail.workspace import materialized


def submission_replay(requests: DataFrame, lifetimes: DataFrame, obs: DataFrame) -> DataFrame:
    """Per request: how many fitting pods existed when it was submitted, what the client did, and whether it met an old run.

    A pod exists from its creation until just before it was deleted, or last
    seen where the deletion is unknown. For ATTACH, ``run_id`` is the pod's, ``phase_then`` the phase
    of its latest reading up to then, and ``stale`` tells that the run had already
    finished: the submission then reports an old run's result as its own.
    """
    req = materialized(with_label_set(requests).select("request_id", "submitted_at", "namespace", "fingerprint", "labels", "label_set"))
    pods = pods_of_label_sets(req, lifetimes, "created_at", "last_seen_at", "deleted_at").select(
        "label_set", F.col("run_id").alias("id"), F.col("created_at").alias("start"), F.coalesce("deleted_at", "last_seen_at").alias("end")
    )
    points = req.select("label_set", F.col("request_id").alias("id"), F.col("submitted_at").alias("at"))
    found = holding(points, pods, "label_set").withColumnsRenamed({"id": "request_id", "only": "run_id"})
    found = materialized(found.join(req.select("request_id", "submitted_at"), "request_id"))

    attached = found.where(F.col("run_id").isNotNull()).select("request_id", "run_id", "submitted_at")
    read = obs.select("run_id", "obs_id", "observed_at", "phase").join(attached.select("run_id").distinct(), "run_id", "left_semi")
    then = latest_reading(attached, read, "request_id", "submitted_at").select("request_id", F.col("phase").alias("phase_then"))
    finished = read.where(F.col("phase").isin(*TERMINAL_PHASES)).groupBy("run_id").agg(F.min("observed_at").alias("finished_at"))
    stale = F.coalesce(F.col("finished_at") <= F.col("submitted_at"), F.lit(False))
    return found.join(then, "request_id", "left").join(finished, "run_id", "left").select(
        "request_id",
        F.col("n").alias("n_matches"),
        submission_action(F.col("n")).alias("action"),
        "run_id",
        "phase_then",
        F.when(F.col("run_id").isNotNull(), stale).alias("stale"),
    )
