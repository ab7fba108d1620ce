"""Live alerts on finished runs whose pod nobody has cleaned up in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podtrail.functions.time import seconds_to_micros
from podtrail.operators.ordered import time_bucket
from podtrail.operators.outcomes import completion_aggregate, earliest_non_null, outcome_columns, startup_aggregate, with_decisions
from podtrail.schemas import DEFAULT_STARTUP_TIMEOUT_S, DELETED_STATUS_CODES, FINISHED_OUTCOMES
from podtrail.sources.tables import read_table, write_table
from podtrail.streaming.alerts import alert_log, standing_alerts, start_alerts

CLEANUP_TIMEOUT_S = 600.0

_MISSED = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("deadline", T.TimestampType()), T.StructField("cleaned_at", T.TimestampType()),
])
_FACTS = T.StructType([*_MISSED, T.StructField("namespace", T.StringType()), T.StructField("name", T.StringType()), T.StructField("decided_at", T.TimestampType())])
_CALL = T.StructType([T.StructField("namespace", T.StringType()), T.StructField("name", T.StringType()), T.StructField("cleaned_at", T.TimestampType())])
_CALL_LOG = T.StructType([*_CALL, T.StructField("batch_id", T.LongType())])
ALERTS = alert_log(_MISSED)


def cleanup_times(readings: DataFrame, deletions: DataFrame, cleanup_s: float = CLEANUP_TIMEOUT_S, startup_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Per run: its outcome, its cleanup deadline and the earliest successful call that gives its run_id.

    Successful calls without a run_id are rows of their own, with the namespace and name that they clean;
    all other calls without one make a single row, which only moves the clock. Works on streams or tables.
    """
    runs = with_decisions(
        readings, startup_s, with_detail=False,
        keep=("run_id", F.col("observed_at").alias("seen_at"), earliest_non_null("namespace").alias("_namespace"), earliest_non_null("name").alias("_name")),
    )
    works = F.col("status_code").isin(*DELETED_STATUS_CODES)
    nameless = works & F.col("run_id").isNull()
    calls = deletions.select(
        "run_id", F.col("requested_at").alias("seen_at"), F.when(works, F.col("requested_at")).alias("cleaned_at"), F.when(nameless, F.col("call_id")).alias("call_id"),
        *[F.when(nameless, F.struct(F.col("requested_at").alias("observed_at"), F.col("call_id").alias("obs_id"), column)).alias(f"_{column}") for column in ("namespace", "name")],
    )
    each = runs.unionByName(calls, allowMissingColumns=True).groupBy("run_id", "call_id").agg(
        F.min("_namespace")["namespace"].alias("namespace"), F.min("_name")["name"].alias("name"), F.min("cleaned_at").alias("cleaned_at"),
        F.max("seen_at").alias("seen_at"), startup_aggregate(), completion_aggregate(),
    )
    facts = each.select("run_id", "call_id", "namespace", "name", "cleaned_at", "seen_at", *outcome_columns()[:2])
    return facts.withColumn("deadline", F.timestamp_micros(F.unix_micros("decided_at") + F.lit(seconds_to_micros(cleanup_s))))


def _cleaned_by_name(runs: DataFrame, calls: DataFrame, cleanup_s: float) -> DataFrame:
    """The ``run_id`` of each run with a call for its namespace and name between its decision and its deadline.

    A call and a run meet in the time bucket of the call. Buckets are as wide as the time allowed, so a
    run looks into two of them, and a name that is used all the time is spread over its buckets.
    """
    calls = calls.select(F.col("namespace").alias("_namespace"), F.col("name").alias("_name"), F.col("cleaned_at").alias("_at"), time_bucket("cleaned_at", cleanup_s).alias("_bucket"))
    spans = runs.select("run_id", "namespace", "name", "decided_at", "deadline", F.explode(
        F.array_distinct(F.array(time_bucket("decided_at", cleanup_s), time_bucket("deadline", cleanup_s)))
    ).alias("bucket"))
    meets = (F.col("namespace") == F.col("_namespace")) & (F.col("name") == F.col("_name")) & (F.col("bucket") == F.col("_bucket"))
    return spans.join(calls, meets & F.col("_at").between(F.col("decided_at"), F.col("deadline")), "left_semi").select("run_id").distinct()


def start_missed_cleanup_alerts(
    readings: DataFrame, deletions: DataFrame, alerts_uri: str, state_uri: str, checkpoint_uri: str,
    cleanup_s: float = CLEANUP_TIMEOUT_S, startup_s: float = DEFAULT_STARTUP_TIMEOUT_S,
) -> StreamingQuery:
    """Start logging to ``alerts_uri`` which finished runs were not cleaned up in time; see :func:`missed_cleanups`.

    ``readings`` and ``deletions`` are streams, and either moves the clock. A call without a run_id cleans the runs of
    its namespace and name that were decided up to ``cleanup_s`` before it. Such calls are kept in a log under
    ``state_uri``, because a run's decision can arrive or change later.
    """
    spark, log = readings.sparkSession, f"{state_uri}/calls"

    def with_unmet(runs: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        named = batch.where(F.col("call_id").isNotNull()).select(*_CALL.fieldNames(), F.lit(batch_id).cast("long").alias("batch_id"))
        write_table(named, log, partition_by=["batch_id"], partitionOverwriteMode="dynamic")
        due = F.coalesce(F.col("outcome").isin(*FINISHED_OUTCOMES) & ~F.coalesce(F.col("cleaned_at") <= F.col("deadline"), F.lit(False)), F.lit(False))
        # Runs that did not change have met all earlier calls, so those before the first changed decision are not read.
        since = batch.where(F.col("run_id").isNotNull() & due).agg(F.min("decided_at").alias("at")).first()["at"]
        calls = read_table(spark, log, "parquet", _CALL_LOG)
        fresh = F.col("batch_id") == batch_id
        calls = calls.where(fresh if since is None else fresh | (F.col("cleaned_at") >= F.lit(since)))
        cleaned = _cleaned_by_name(runs.where(due), calls, cleanup_s).select(F.col("run_id").alias("_cleaned"))
        return runs.join(cleaned, F.col("run_id") == F.col("_cleaned"), "left").withColumn("unmet", due & F.col("_cleaned").isNull())

    return start_alerts(cleanup_times(readings, deletions, cleanup_s, startup_s), _FACTS, _MISSED, with_unmet, alerts_uri, state_uri, checkpoint_uri)


def missed_cleanups(spark: SparkSession, alerts_uri: str) -> DataFrame:
    """(run_id, outcome, deadline, cleaned_at) of the runs whose alert stands; ``cleaned_at`` is the first call for the run, if any came later."""
    return standing_alerts(spark, alerts_uri, _MISSED)
