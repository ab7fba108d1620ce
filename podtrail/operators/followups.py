"""What happens around a run's deciding readings: activity after the end, crash loops, exit codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.functions.statuses import driver_exit_code
from podtrail.operators.outcomes import run_facts
from podtrail.operators.ordered import running, time_bucket
from podtrail.operators.readings import READING_BUCKET_S
from podtrail.schemas import DEFAULT_STARTUP_TIMEOUT_S, STARTED, TERMINAL_PHASES


def _after(at: str, obs_id: str) -> Column:
    """The reading comes after the one identified by (``at``, ``obs_id``) in (observed_at, obs_id) order."""
    return (F.col("observed_at") > F.col(at)) | (
        (F.col("observed_at") == F.col(at)) & (F.col("obs_id") > F.col(obs_id))
    )


def activity_after_terminal(obs: DataFrame, bucket_s: float = READING_BUCKET_S) -> DataFrame:
    """Runs whose readings go on after their first terminal reading: how many, and the last phase.

    One bucketed ordered scan per run gives each distinct reading the earliest
    terminal reading strictly before it; the reading is later activity exactly
    when there is one. A run with a large share of all readings is spread over
    its time buckets, and copies of a reading are dropped in the same pass.
    """
    terminal = F.col("phase").isin(*TERMINAL_PHASES)
    readings = obs.select("obs_id", "run_id", "observed_at", "phase")
    scanned = running(
        readings, ["run_id"], [F.col("observed_at"), F.col("obs_id")], time_bucket("observed_at", bucket_s),
        F.when(terminal, F.struct("observed_at", "obs_id")), "min", "before", "_end", distinct_on=["obs_id"],
    )
    later = scanned.where(F.col("_end").isNotNull())
    return later.groupBy("run_id").agg(
        F.min("_end")["observed_at"].alias("first_terminal_at"),
        F.count("*").alias("later_readings"),
        F.max(F.struct("observed_at", "obs_id", "phase"))["phase"].alias("last_phase"),
    )


# Tasks that share the crash readings of one run.
CRASH_SHARES = 32


def crash_loops_after_start(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Started runs with CrashLoopBackOff readings after startup, which the outcome rules ignore."""
    def crashing(col: str) -> Column:
        return F.exists(
            F.coalesce(col, F.array()),
            lambda s: F.coalesce(s["state"]["waiting"]["reason"] == F.lit("CrashLoopBackOff"), F.lit(False)),
        )

    facts = run_facts(obs, timeout_s).where(F.col("startup") == F.lit(STARTED)).select(
        "run_id", "outcome", F.col("started_at").alias("_at"), F.col("started_obs_id").alias("_id")
    )
    crashes = (
        obs.where(crashing("container_statuses") | crashing("init_container_statuses"))
        .select("obs_id", "run_id", "observed_at")
        .dropDuplicates(["obs_id"])
    )
    return (
        crashes.join(facts, "run_id")
        .where(_after("_at", "_id"))
        # Dealt out anew, so that a skewed join may be split and a hot run is summed up in many tasks.
        .repartition("run_id", F.pmod(F.hash("obs_id"), F.lit(CRASH_SHARES)))
        .groupBy("run_id")
        .agg(
            F.min("observed_at").alias("first_crash_at"),
            F.count("*").alias("crash_readings"),
            F.first("outcome").alias("outcome"),
        )
    )


def exit_code_counts(obs: DataFrame) -> DataFrame:
    """Runs per (phase, driver exit code) at each run's first terminal reading."""
    first_end = (
        obs.where(F.col("phase").isin(*TERMINAL_PHASES))
        .groupBy("run_id")
        .agg(F.min(F.struct("observed_at", "obs_id", "phase", driver_exit_code().alias("exit_code"))).alias("_e"))
    )
    return first_end.groupBy(F.col("_e")["phase"].alias("phase"), F.col("_e")["exit_code"].alias("exit_code")).agg(
        F.count("*").alias("runs")
    )
