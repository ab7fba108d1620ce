"""Reports over runs: outcome counts, applications, latencies, durations, sessions, concurrency.

Every report starts from :func:`run_facts`, a single aggregation over the
readings keyed by run, so each needs one pass over the readings plus work
proportional to the number of runs. Reports that read the per-run table
several times (ordered scans read their input twice) materialize it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podtrail.functions.time import seconds_between, utc_date
from podtrail.operators.ordered import next_row, previous_row, running, time_bucket
from podtrail.operators.outcomes import run_facts
from podtrail.schemas import (
    DEFAULT_STARTUP_TIMEOUT_S,
    FAILED,
    FAILURE_OUTCOMES,
    FINISHED_OUTCOMES,
    OUTCOMES,
    PENDING_OUTCOME,
    RUNNING_OUTCOME,
    START_FATAL,
    START_TIMEOUT,
    STARTED,
    SUCCEEDED,
)
from podtrail.workspace import materialized

# Width of the time buckets an application's runs are cut into for ordered scans.
RUN_BUCKET_S = 6 * 3600.0

_COUNT_NAMES = {
    SUCCEEDED: "succeeded",
    FAILED: "failed",
    START_FATAL: "start_fatal",
    START_TIMEOUT: "start_timeout",
    RUNNING_OUTCOME: "running",
    PENDING_OUTCOME: "pending",
}


def _outcome_counts() -> list[Column]:
    return [F.count(F.when(F.col("outcome") == F.lit(o), 1)).alias(_COUNT_NAMES[o]) for o in OUTCOMES]


def _is_failure() -> Column:
    return F.col("outcome").isin(*FAILURE_OUTCOMES)


def _named(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("namespace").isNotNull() & F.col("name").isNotNull())


def outcome_counts_by_namespace(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    return run_facts(obs, timeout_s).groupBy("namespace", "outcome").agg(F.count("*").alias("runs"))


def outcome_rollup(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Run counts per (namespace, outcome), per namespace, per outcome and in total, told apart by ``level``."""
    return (
        run_facts(obs, timeout_s)
        .cube("namespace", "outcome")
        .agg(F.grouping_id().cast("int").alias("level"), F.count("*").alias("runs"))
        .select("level", "namespace", "outcome", "runs")
    )


def outcomes_by_application(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Per (namespace, name): runs, runs per outcome and the success rate of decided runs."""
    counts = run_facts(obs, timeout_s).groupBy("namespace", "name").agg(F.count("*").alias("runs"), *_outcome_counts())
    decided = F.col("succeeded") + F.col("failed") + F.col("start_fatal") + F.col("start_timeout")
    return counts.withColumn("success_rate", F.when(decided > 0, F.col("succeeded") / decided))


def daily_run_report(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Per UTC day of the wait start and namespace: runs and runs per outcome."""
    return (
        run_facts(obs, timeout_s)
        .withColumn("day", utc_date("wait_started_at"))
        .groupBy("day", "namespace")
        .agg(F.count("*").alias("runs"), *_outcome_counts())
    )


def top_failing_applications(obs: DataFrame, k: int = 10, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """The ``k`` applications with the most failed runs (ties by namespace, then name).

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only ``k`` rows per partition move.
    """
    apps = (
        _named(run_facts(obs, timeout_s))
        .groupBy("namespace", "name")
        .agg(F.count(F.when(_is_failure(), 1)).alias("failures"), F.count("*").alias("runs"))
        .where(F.col("failures") > 0)
    )
    order = [F.col("failures").desc(), F.col("namespace"), F.col("name")]
    top = apps.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "namespace", "name", "failures", "runs"
    )


def run_summaries(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """One row per run: where and when it ran, readings and copies, outcome and decision time."""
    counts = obs.groupBy("run_id").agg(F.count("*").alias("_rows"), F.count_distinct("obs_id").alias("readings"))
    facts = run_facts(obs, timeout_s)
    return facts.join(counts, "run_id").select(
        "run_id",
        "namespace",
        "name",
        "wait_started_at",
        "first_seen",
        "last_seen",
        "readings",
        (F.col("_rows") - F.col("readings")).alias("copies"),
        "outcome",
        "decided_at",
    )


def startup_latency(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Per started run: seconds from the wait start to the reading that showed it started (may be negative)."""
    return (
        run_facts(obs, timeout_s)
        .where(F.col("startup") == F.lit(STARTED))
        .select("run_id", "namespace", seconds_between("started_at", "wait_started_at").alias("startup_s"))
    )


def startup_latency_anomalies(
    obs: DataFrame, min_runs: int = 10, z_limit: float = 3.0, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S
) -> DataFrame:
    """Started runs whose startup z-score within their namespace is above ``z_limit``."""
    lat = startup_latency(obs, timeout_s)
    stats = lat.groupBy("namespace").agg(
        F.count("*").alias("_n"), F.avg("startup_s").alias("_mean"), F.stddev_samp("startup_s").alias("_sd")
    ).where((F.col("_n") >= min_runs) & (F.col("_sd") > 0))
    stats = stats.withColumnRenamed("namespace", "_ns")
    joined = lat.join(stats, lat["namespace"].eqNullSafe(stats["_ns"]))
    z = (F.col("startup_s") - F.col("_mean")) / F.col("_sd")
    return joined.select("run_id", "namespace", "startup_s", z.alias("z")).where(F.col("z") > F.lit(z_limit))


def startup_latency_quantiles(
    obs: DataFrame, accuracy: int = 10000, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S
) -> DataFrame:
    """Per namespace: started runs and approximate 50th, 90th and 99th percentile startup seconds."""
    q = F.percentile_approx("startup_s", [0.5, 0.9, 0.99], accuracy)
    return (
        startup_latency(obs, timeout_s)
        .groupBy("namespace")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("namespace", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def run_durations(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Per finished run: seconds from startup to completion and from the wait start to completion."""
    return (
        run_facts(obs, timeout_s)
        .where(F.col("outcome").isin(*FINISHED_OUTCOMES))
        .select(
            "run_id",
            "outcome",
            seconds_between("decided_at", "started_at").alias("run_s"),
            seconds_between("decided_at", "wait_started_at").alias("total_s"),
        )
    )


def hung_runs(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Runs that are still going after longer than any successful run of their application took.

    Both spans begin with the reading that showed the run started; the table's latest reading is now.
    Applications that never succeeded offer no comparison, so streaming jobs are left alone.
    """
    facts = materialized(run_facts(obs, timeout_s).select("run_id", "namespace", "name", "outcome", "started_at", "decided_at", "last_seen"))
    longest = _named(facts).where(F.col("outcome") == F.lit(SUCCEEDED)).groupBy("namespace", "name").agg(
        F.max(seconds_between("decided_at", "started_at")).alias("longest_s")
    )
    now = facts.agg(F.max(F.unix_micros("last_seen")).alias("now")).first()["now"] or 0
    going = facts.where(F.col("outcome") == F.lit(RUNNING_OUTCOME)).join(longest, ["namespace", "name"])
    going = going.withColumn("running_s", seconds_between(F.timestamp_micros(F.lit(now)), "started_at"))
    return going.where(F.col("running_s") > F.col("longest_s")).select(
        "run_id", "namespace", "name", "running_s", "longest_s", F.col("last_seen").alias("last_seen_at")
    )


def failure_rate_sliding(
    obs: DataFrame, width: str = "1 hour", slide: str = "15 minutes", timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S
) -> DataFrame:
    """Failure rate of decided runs (placed at decided_at) per sliding window."""
    decided = run_facts(obs, timeout_s).where(F.col("outcome").isin(SUCCEEDED, *FAILURE_OUTCOMES))
    return (
        decided.groupBy(F.window("decided_at", width, slide)["start"].alias("window_start"))
        .agg(F.count("*").alias("decided"), F.count(F.when(F.col("outcome") != F.lit(SUCCEEDED), 1)).alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("decided"))
    )


def startup_within_timeout_by_day(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Per (UTC day of the wait start, namespace): runs by startup verdict and the share that started in time.

    A run started in time when its startup verdict is STARTED: a non-Pending
    reading came before any fatal waiting reason and within ``timeout_s``.
    """
    startup = F.col("startup")
    return (
        run_facts(obs, timeout_s)
        .groupBy(utc_date("wait_started_at").alias("day"), "namespace")
        .agg(
            F.count("*").alias("runs"),
            F.count(F.when(startup == F.lit(STARTED), 1)).alias("started"),
            F.count(F.when(startup == F.lit(START_FATAL), 1)).alias("start_fatal"),
            F.count(F.when(startup == F.lit(START_TIMEOUT), 1)).alias("start_timeout"),
            F.count(F.when(startup == F.lit(PENDING_OUTCOME), 1)).alias("pending"),
        )
        .withColumn("started_share", F.col("started") / F.col("runs"))
    )


def _app_runs(obs: DataFrame, timeout_s: float) -> DataFrame:
    return _named(run_facts(obs, timeout_s))


def _by_app_in_order(df: DataFrame, bucket_s: float):
    return ["namespace", "name"], ["wait_started_at", "run_id"], time_bucket("wait_started_at", bucket_s)


def flaky_applications(
    obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S, bucket_s: float = RUN_BUCKET_S
) -> DataFrame:
    """Applications with both succeeded and failed runs, and how often consecutive results flip."""
    runs = _app_runs(obs, timeout_s).where((F.col("outcome") == F.lit(SUCCEEDED)) | _is_failure())
    runs = materialized(
        runs.select("run_id", "namespace", "name", "wait_started_at", (F.col("outcome") == F.lit(SUCCEEDED)).alias("_ok"))
    )
    keys, order, bucket = _by_app_in_order(runs, bucket_s)
    pairs = previous_row(runs, keys, order, ["_ok"], bucket)
    flip = F.col("prev").isNotNull() & (F.col("prev")["_ok"] != F.col("_ok"))
    return (
        pairs.groupBy("namespace", "name")
        .agg(
            F.count(F.when(F.col("_ok"), 1)).alias("succeeded"),
            F.count(F.when(~F.col("_ok"), 1)).alias("failures"),
            F.count(F.when(flip, 1)).alias("flips"),
        )
        .where((F.col("succeeded") > 0) & (F.col("failures") > 0))
    )


def retry_sessions(
    obs: DataFrame, gap_s: float = 1800.0, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S, bucket_s: float = RUN_BUCKET_S
) -> DataFrame:
    """An application's runs split where the wait start moves on by more than ``gap_s``; per session its size and end."""
    runs = materialized(_app_runs(obs, timeout_s).select("run_id", "namespace", "name", "wait_started_at", "outcome"))
    keys, order, bucket = _by_app_in_order(runs, bucket_s)
    with_prev = previous_row(runs, keys, order, [], bucket)
    starts = F.col("prev").isNull() | (
        seconds_between(F.col("wait_started_at"), F.col("prev")["wait_started_at"]) > F.lit(gap_s)
    )
    flagged = materialized(with_prev.withColumn("_starts", starts).drop("prev"))
    sessions = running(
        flagged, keys, [F.col(c) for c in order], bucket,
        F.when(F.col("_starts"), F.col("wait_started_at")), "max", "upto", "session_start",
    )
    return sessions.groupBy("namespace", "name", "session_start").agg(
        F.count("*").alias("n_runs"),
        F.max(F.struct("wait_started_at", "run_id", "outcome"))["outcome"].alias("last_outcome"),
        F.max(F.col("outcome") == F.lit(SUCCEEDED)).alias("succeeded"),
    )


def time_to_recovery(
    obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S, bucket_s: float = RUN_BUCKET_S
) -> DataFrame:
    """Per failed run: the application's next succeeded run and the seconds between their decisions."""
    runs = materialized(
        _app_runs(obs, timeout_s).select("run_id", "namespace", "name", "wait_started_at", "outcome", "decided_at")
    )
    keys, order, bucket = _by_app_in_order(runs, bucket_s)
    nxt = next_row(runs, keys, order, ["decided_at"], bucket, where=F.col("outcome") == F.lit(SUCCEEDED))
    return nxt.where(_is_failure()).select(
        "run_id",
        "namespace",
        "name",
        F.col("next")["run_id"].alias("next_success_run_id"),
        seconds_between(F.col("next")["decided_at"], F.col("decided_at")).alias("recovery_s"),
    )


def pod_name_reuse(
    obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S, bucket_s: float = RUN_BUCKET_S
) -> DataFrame:
    """(namespace, name) pairs used by two or more runs, with runs whose lifetimes overlap another's.

    Sorted by wait start, a run overlaps an earlier one exactly when the
    latest end among earlier runs reaches its start, and a later one exactly
    when the next start falls within its own interval.
    """
    runs = materialized(_app_runs(obs, timeout_s).select("run_id", "namespace", "name", "wait_started_at", "last_seen"))
    valid = F.col("last_seen") >= F.col("wait_started_at")
    keys, order, bucket = _by_app_in_order(runs, bucket_s)
    ends = materialized(
        running(runs, keys, [F.col(c) for c in order], bucket, F.when(valid, F.col("last_seen")), "max", "before", "_prev_end")
    )
    starts = running(ends, keys, [F.col(c) for c in order], bucket, F.when(valid, F.col("wait_started_at")), "min", "after", "_next_start")
    overlaps = valid & (
        (F.col("_prev_end") >= F.col("wait_started_at")) | (F.col("_next_start") <= F.col("last_seen"))
    )
    return (
        starts.groupBy("namespace", "name")
        .agg(
            F.count("*").alias("runs"),
            F.min("wait_started_at").alias("first_wait"),
            F.max("wait_started_at").alias("last_wait"),
            F.count(F.when(overlaps, 1)).alias("overlapping"),
        )
        .where(F.col("runs") >= 2)
    )


def concurrent_runs(
    obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S, bucket_s: float = 3600.0
) -> DataFrame:
    """Per namespace: the peak number of runs active at one instant and the first instant it is reached.

    A sweep over +1 (start) and -1 (end) events in time order, starts before
    ends at the same instant since intervals are closed; the running sum is
    computed with the bucketed scan so a large namespace is not one task.
    """
    runs = materialized(
        run_facts(obs, timeout_s).select(
            "run_id", "namespace", F.least("wait_started_at", "first_seen").alias("_start"), F.col("last_seen").alias("_end")
        )
    )
    events = runs.select("namespace", "run_id", F.col("_start").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("delta")).unionByName(
        runs.select("namespace", "run_id", F.col("_end").alias("t"), F.lit(1).alias("kind"), F.lit(-1).alias("delta"))
    )
    active = running(
        events, ["namespace"], [F.col("t"), F.col("kind"), F.col("run_id")], time_bucket("t", bucket_s),
        F.col("delta"), "sum", "upto", "active",
    )
    best = F.max(F.when(F.col("kind") == 0, F.struct(F.col("active"), (-F.unix_micros("t")).alias("neg_t"))))
    return active.groupBy("namespace").agg(best.alias("_b")).select(
        "namespace",
        F.col("_b")["active"].cast("long").alias("max_active"),
        F.timestamp_micros(-F.col("_b")["neg_t"]).alias("peak_at"),
    )
