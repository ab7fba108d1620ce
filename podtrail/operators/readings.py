"""Reports over individual pod readings: sequences, gaps, lateness, reasons, restarts, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podtrail.functions.statuses import waiting_reasons
from podtrail.functions.time import seconds_between, utc_date
from podtrail.operators.ordered import previous_row, running, time_bucket
from podtrail.schemas import FATAL_WAITING_REASONS, KNOWN_PHASES, PENDING

# Width of the time buckets a run's readings are cut into for ordered scans.
READING_BUCKET_S = 300.0


def distinct_readings(obs: DataFrame, *columns: str) -> DataFrame:
    """One row per obs_id (re-delivered copies are identical), keeping only ``columns``."""
    cols = list(dict.fromkeys(["obs_id", *columns]))
    return obs.select(*cols).dropDuplicates(["obs_id"])


def with_previous_reading(obs: DataFrame, *carry: str, bucket_s: float = READING_BUCKET_S) -> DataFrame:
    """Distinct readings with ``prev``: the run's previous reading in (observed_at, obs_id) order."""
    d = obs.select(*dict.fromkeys(["obs_id", "run_id", "observed_at", *carry]))
    return previous_row(
        d, ["run_id"], ["observed_at", "obs_id"], list(carry), time_bucket("observed_at", bucket_s), distinct_on=["obs_id"]
    )


def latest_reading(points: DataFrame, obs: DataFrame, id: str, at: str, bucket_s: float = READING_BUCKET_S) -> DataFrame:
    """(id, run_id, observed_at, phase): the run's last reading taken at or before each point, nulls where it has none.

    ``points`` has run_id, a unique id and a time. An as-of join written as
    one ordered scan: points and readings of a run are merged in time order
    (readings first at equal times) and each point takes the latest reading
    before it, with the bucketed scan keeping a long run from landing in one task.
    """
    # Re-delivered copies of a reading carry the same struct, so the running
    # maximum is the same with them: no de-duplication shuffle is needed.
    readings = obs.where(F.col("run_id").isNotNull()).select(
        "run_id", F.col("observed_at").alias("t"), F.lit(0).alias("kind"), F.col("obs_id").alias("id"),
        F.struct("observed_at", "obs_id", "phase").alias("_r"),
    )
    asked = points.where(F.col("run_id").isNotNull()).select(
        "run_id", F.col(at).alias("t"), F.lit(1).alias("kind"), F.col(id).alias("id"),
        F.lit(None).cast(readings.schema["_r"].dataType).alias("_r"),
    )
    merged = running(
        readings.unionByName(asked), ["run_id"], [F.col("t"), F.col("kind"), F.col("id")],
        time_bucket("t", bucket_s), F.col("_r"), "max", "upto", "_last",
    )
    return merged.where(F.col("kind") == 1).select(F.col("id").alias(id), "run_id", "_last.observed_at", "_last.phase")


def phase_transitions(obs: DataFrame) -> DataFrame:
    """Counts of consecutive reading pairs per run whose phases differ (null is a phase of its own)."""
    pairs = with_previous_reading(obs, "phase").where(F.col("prev").isNotNull())
    changed = pairs.where(~F.col("prev")["phase"].eqNullSafe(F.col("phase")))
    return changed.groupBy(F.col("prev")["phase"].alias("from_phase"), F.col("phase").alias("to_phase")).agg(
        F.count("*").alias("transitions"), F.count_distinct("run_id").alias("runs")
    )


def phase_dwell_times(obs: DataFrame) -> DataFrame:
    """Per run and phase: readings in it, and observed seconds until each one's next reading."""
    pairs = with_previous_reading(obs, "phase")
    counted = pairs.select("run_id", "phase", F.lit(1).alias("n"), F.lit(0.0).alias("s"))
    dwell = pairs.where(F.col("prev").isNotNull()).select(
        "run_id",
        F.col("prev")["phase"].alias("phase"),
        F.lit(0).alias("n"),
        seconds_between(F.col("observed_at"), F.col("prev")["observed_at"]).alias("s"),
    )
    return (
        counted.unionByName(dwell)
        .groupBy("run_id", "phase")
        .agg(F.sum("n").cast("long").alias("readings"), F.sum("s").alias("seconds"))
    )


def observation_gaps(obs: DataFrame, threshold_s: float = 600.0) -> DataFrame:
    """Silences longer than ``threshold_s`` between consecutive readings of a run."""
    pairs = with_previous_reading(obs).where(F.col("prev").isNotNull())
    gap = seconds_between(F.col("observed_at"), F.col("prev")["observed_at"])
    return pairs.select(
        "run_id",
        F.col("prev")["observed_at"].alias("gap_start"),
        F.col("observed_at").alias("gap_end"),
        gap.alias("gap_s"),
    ).where(F.col("gap_s") > F.lit(threshold_s))


def late_observations(obs: DataFrame, threshold_s: float = 600.0) -> DataFrame:
    """Per UTC day of observed_at and namespace: readings, those ingested over ``threshold_s`` late, max delay."""
    # Copies of a reading share every column, so grouping on (day, namespace,
    # obs_id) removes them; the aggregate holds only fixed-width values and runs
    # as a map-side hash aggregate.
    delay = seconds_between("ingested_at", "observed_at")
    return (
        obs.groupBy(utc_date("observed_at").alias("day"), "namespace", "obs_id")
        .agg(F.max(delay).alias("delay"))
        .groupBy("day", "namespace")
        .agg(
            F.count("*").alias("total"),
            F.count(F.when(F.col("delay") > F.lit(threshold_s), 1)).alias("late"),
            F.max("delay").alias("max_delay_s"),
        )
    )


def _status_rows(obs: DataFrame, *columns: str) -> DataFrame:
    """One row per status of either list: ``kind`` ('regular' or 'init') and ``status``."""
    tagged = F.concat(
        F.transform(F.coalesce("container_statuses", F.array()), lambda s: F.struct(F.lit("regular").alias("kind"), s.alias("status"))),
        F.transform(F.coalesce("init_container_statuses", F.array()), lambda s: F.struct(F.lit("init").alias("kind"), s.alias("status"))),
    )
    return obs.select(*columns, F.explode(tagged).alias("_s")).select(*columns, "_s.kind", "_s.status")


def fatal_reason_counts(obs: DataFrame) -> DataFrame:
    """Per fatal reason and list kind: distinct readings and runs waiting on it."""
    s = _status_rows(obs, "obs_id", "run_id")
    hits = (
        s.select("obs_id", "run_id", "kind", F.col("status")["state"]["waiting"]["reason"].alias("reason"))
        .where(F.col("reason").isin(*FATAL_WAITING_REASONS))
        .dropDuplicates(["reason", "kind", "obs_id"])
    )
    return hits.groupBy("reason", "kind").agg(
        F.count("*").alias("readings"), F.count_distinct("run_id").alias("runs")
    )


def approx_top_waiting_reasons(obs: DataFrame, k: int = 10) -> DataFrame:
    """Per namespace, the ``k`` most frequent waiting reasons over (reading, reason) hits.

    Counts are exact: hits are de-duplicated per reading and pre-aggregated
    map-side, and the per-namespace ranking runs over the aggregated
    (namespace, reason) rows only.
    """
    reasons = F.array_distinct(
        F.concat(waiting_reasons("container_statuses"), waiting_reasons("init_container_statuses"))
    )
    hits = (
        obs.select("obs_id", "namespace", F.explode(reasons).alias("reason"))
        .dropDuplicates(["obs_id", "reason"])
        .groupBy("namespace", "reason")
        .agg(F.count("*").alias("hits"))
    )
    w = Window.partitionBy("namespace").orderBy(F.col("hits").desc(), F.col("reason"))
    return hits.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def restart_counts_per_run(obs: DataFrame) -> DataFrame:
    """Per run: the highest restart count seen and distinct (kind, name) containers that restarted."""
    tagged = F.concat(
        F.transform(F.coalesce("container_statuses", F.array()), lambda s: F.struct(F.lit("regular").alias("kind"), s["name"].alias("name"), s["restart_count"].alias("rc"))),
        F.transform(F.coalesce("init_container_statuses", F.array()), lambda s: F.struct(F.lit("init").alias("kind"), s["name"].alias("name"), s["restart_count"].alias("rc"))),
    )
    per_container = (
        obs.select("run_id", F.explode_outer(tagged).alias("_s"))
        .groupBy("run_id", F.col("_s.kind").alias("kind"), F.col("_s.name").alias("name"))
        .agg(F.max("_s.rc").alias("rc"))
    )
    return per_container.groupBy("run_id").agg(
        F.max("rc").alias("max_restarts"),
        F.count(F.when(F.col("name").isNotNull() & (F.col("rc") > 0), 1)).alias("containers_restarted"),
    )


def pending_backlog_timeseries(obs: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Per epoch-aligned window and namespace: runs and readings seen in phase Pending."""
    pending = obs.where(F.col("phase") == F.lit(PENDING))
    per_run = pending.groupBy(
        F.window("observed_at", width)["start"].alias("window_start"), "namespace", "run_id"
    ).agg(F.count_distinct("obs_id").alias("n"))
    return per_run.groupBy("window_start", "namespace").agg(
        F.count("*").alias("pending_runs"), F.sum("n").cast("long").alias("readings")
    )


def approx_distinct_applications(obs: DataFrame) -> DataFrame:
    """Per UTC day: distinct (namespace, name) applications read that day, and distinct readings.

    The application count is exact, which always lies within any error bound
    asked of an estimate: readings are first reduced map-side to distinct
    (day, application) pairs, so only those pairs are shuffled; a HyperLogLog
    sketch would save little here and gives no hard bound on small days.
    """
    day = utc_date("observed_at").alias("day")
    apps = (
        obs.where(F.col("namespace").isNotNull() & F.col("name").isNotNull())
        .select(day, "namespace", "name")
        .distinct()
        .groupBy("day")
        .agg(F.count("*").alias("apps"))
    )
    readings = obs.select(day, "obs_id").distinct().groupBy("day").agg(F.count("*").alias("readings"))
    return apps.join(readings, "day").select("day", "apps", "readings")


QUALITY_CHECKS = (
    "copy_rows",
    "null_namespace",
    "null_name",
    "null_phase",
    "unknown_phase",
    "before_wait",
    "null_status_list",
    "wait_start_varies",
)


def observation_quality_report(obs: DataFrame) -> DataFrame:
    """One row per data-quality check with the number of readings failing it (copies for copy_rows)."""
    # Copies are equal, so any aggregate gives their value. All values have a fixed width and are read from rows
    # dealt by reading, so a task holds its share of the readings in a hash table instead of sorting an input split.
    checked = obs.select(
        "obs_id",
        "run_id",
        "wait_started_at",
        F.col("namespace").isNull().alias("null_namespace"),
        F.col("name").isNull().alias("null_name"),
        F.col("phase").isNull().alias("null_phase"),
        F.coalesce(~F.col("phase").isin(*KNOWN_PHASES), F.lit(False)).alias("unknown_phase"),
        (F.col("observed_at") < F.col("wait_started_at")).alias("before_wait"),
        F.col("container_statuses").isNull().alias("null_status_list"),
    )
    tasks = int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_reading = checked.repartition(tasks, "obs_id").groupBy("obs_id").agg(
        (F.count("*") - 1).alias("copies"), *[F.max(c).alias(c) for c in checked.columns if c != "obs_id"]
    )
    flag = lambda c: F.sum(F.col(c).cast("long"))
    per_run = per_reading.groupBy("run_id").agg(
        F.sum("copies").alias("copy_rows"),
        flag("null_namespace").alias("null_namespace"),
        flag("null_name").alias("null_name"),
        flag("null_phase").alias("null_phase"),
        flag("unknown_phase").alias("unknown_phase"),
        flag("before_wait").alias("before_wait"),
        flag("null_status_list").alias("null_status_list"),
        F.when(F.min("wait_started_at") != F.max("wait_started_at"), F.count("*")).otherwise(0).alias("wait_start_varies"),
    )
    totals = per_run.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_CHECKS])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows")) for c in QUALITY_CHECKS])
    )
    return totals.select(stacked.alias("_c")).select("_c.check", "_c.rows")
