"""Reports over the pod cleanup call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podtrail.operators.readings import READING_BUCKET_S, latest_reading
from podtrail.functions.time import MICROS_PER_SECOND, micros_between, utc_date
from podtrail.schemas import DELETED_STATUS_CODES, FINISHED_OUTCOMES

DELETED = "DELETED"
DELETE_FAILED = "DELETE_FAILED"
NOT_ATTEMPTED = "NOT_ATTEMPTED"


def cleanup_latency(facts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Per (namespace, UTC day of the verdict): how soon finished runs got a successful cleanup call.

    ``facts`` holds run_id, namespace, outcome and decided_at per run. A
    finished run (FAILED or SUCCEEDED) is cleaned when a call for its run_id
    answered 200, 202 or 404 at or after its verdict; its latency is the
    seconds from the verdict to the earliest such call. Columns: finished and
    cleaned run counts, mean and largest latency of the cleaned runs.

    One left join on run_id with the time test as its condition, so each call
    meets only its own run's row; the per-run minimum then reuses the join's
    partitioning on run_id.
    """
    finished = facts.where(F.col("outcome").isin(*FINISHED_OUTCOMES)).select("run_id", "namespace", "decided_at")
    calls = deletions.where(F.col("run_id").isNotNull() & F.col("status_code").isin(*DELETED_STATUS_CODES)).select(
        F.col("run_id").alias("_call_run"), "requested_at"
    )
    cond = (F.col("run_id") == F.col("_call_run")) & (F.col("requested_at") >= F.col("decided_at"))
    per_run = (
        finished.join(calls, cond, "left")
        .groupBy("run_id", "namespace", "decided_at")
        .agg(F.min("requested_at").alias("_cleaned_at"))
        .withColumn("_latency_us", micros_between(F.col("_cleaned_at"), F.col("decided_at")))
    )
    # Whole microseconds sum exactly, so the mean does not depend on summation order.
    per_second = F.lit(float(MICROS_PER_SECOND))
    return per_run.groupBy("namespace", utc_date("decided_at").alias("day")).agg(
        F.count("*").alias("finished"),
        F.count("_cleaned_at").alias("cleaned"),
        (F.avg("_latency_us") / per_second).alias("mean_latency_s"),
        (F.max("_latency_us") / per_second).alias("max_latency_s"),
    )


def deletion_errors(deletions: DataFrame) -> DataFrame:
    """Failed cleanup calls (not 200, 202 or 404) per (namespace, status_code)."""
    failed = deletions.where(~F.col("status_code").isin(*DELETED_STATUS_CODES))
    return failed.groupBy("namespace", "status_code").agg(
        F.count("*").alias("calls"),
        F.count_distinct("name").alias("pods"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def cleanup_status(outcomes: DataFrame, deletions: DataFrame) -> DataFrame:
    """Per finished run (FAILED or SUCCEEDED): whether its pod was deleted, the calls and the last answer."""
    calls = deletions.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count("*").alias("n_calls"),
        F.max(F.col("status_code").isin(*DELETED_STATUS_CODES)).alias("_ok"),
        F.max(F.struct("requested_at", "call_id", "status_code"))["status_code"].alias("last_status"),
    )
    finished = outcomes.where(F.col("outcome").isin(*FINISHED_OUTCOMES)).select("run_id", "outcome")
    cleanup = (
        F.when(F.col("n_calls").isNull(), F.lit(NOT_ATTEMPTED))
        .when(F.col("_ok"), F.lit(DELETED))
        .otherwise(F.lit(DELETE_FAILED))
    )
    return finished.join(calls, "run_id", "left").select(
        "run_id", "outcome", cleanup.alias("cleanup"), F.coalesce("n_calls", F.lit(0)).alias("n_calls"), "last_status"
    )


def state_at_deletion(deletions: DataFrame, obs: DataFrame, bucket_s: float = READING_BUCKET_S) -> DataFrame:
    """Per cleanup call with a run: the run's last reading taken at or before the call, and its phase."""
    found = latest_reading(deletions, obs, "call_id", "requested_at", bucket_s)
    return found.select("call_id", "run_id", F.col("phase").alias("phase_at_call"), "observed_at")
