"""Live alerts on runs that have not started in time, also when their own readings have stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podtrail.functions.statuses import has_fatal_waiting
from podtrail.functions.time import seconds_to_micros
from podtrail.schemas import DEFAULT_STARTUP_TIMEOUT_S, PENDING
from podtrail.streaming.alerts import alert_log, standing_alerts, start_alerts

_WAITING = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("deadline", T.TimestampType()), T.StructField("settled_at", T.TimestampType())])
ALERTS = alert_log(_WAITING)


def startup_times(readings: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Per run: its startup deadline, the earliest reading that settled its start, and its latest reading.

    A start is settled by a fatal waiting reason or any phase but Pending. Works on a stream or a table.
    """
    fatal = has_fatal_waiting("container_statuses", "init_container_statuses")
    settles = fatal | ~F.col("phase").eqNullSafe(F.lit(PENDING))
    seen = readings.select("run_id", "wait_started_at", "observed_at", F.when(settles, F.col("observed_at")).alias("settled_at"))
    deadline = F.timestamp_micros(F.unix_micros(F.min("wait_started_at")) + F.lit(seconds_to_micros(timeout_s)))
    return seen.groupBy("run_id").agg(deadline.alias("deadline"), F.min("settled_at").alias("settled_at"), F.max("observed_at").alias("seen_at"))


def start_overdue_alerts(
    readings: DataFrame, alerts_uri: str, state_uri: str, checkpoint_uri: str, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S
) -> StreamingQuery:
    """Start logging to ``alerts_uri`` which runs of a reading stream are overdue to start; see :func:`overdue_runs`."""
    unsettled = ~F.coalesce(F.col("settled_at") <= F.col("deadline"), F.lit(False))
    return start_alerts(startup_times(readings, timeout_s), _WAITING, _WAITING, unsettled, alerts_uri, state_uri, checkpoint_uri)


def overdue_runs(spark: SparkSession, alerts_uri: str) -> DataFrame:
    """(run_id, deadline, settled_at) of the runs whose alert stands."""
    return standing_alerts(spark, alerts_uri, _WAITING)
