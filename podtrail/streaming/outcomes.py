"""Run outcomes over a live stream of pod readings, one row per run session.

Two Structured Streaming queries:

1. **Lateness filter** (:func:`start_lateness_filter`). A reading is late when
   its observed_at is more than ``delay`` before the largest observed_at of
   all readings ingested strictly earlier. Spark's own watermark only moves
   between micro-batches, so it would keep late readings that share a batch
   with newer ones; this stage applies the rule exactly, per reading, inside
   ``foreachBatch``: the running maximum within the batch comes from the
   bucketed ordered scan, the maximum of earlier batches from a log of two
   entries kept next to the checkpoint. Of every accepted reading it writes what
   the outcome rules take from it, so the long status lists are not stored again.
   They are written per batch id, so a replayed batch overwrites its own output (exactly once).
2. **Sessions** (:func:`session_outcomes`). The accepted readings are read as
   a file stream, watermarked on observed_at, grouped by
   ``session_window(observed_at, gap)`` per run with the same aggregates as
   the batch outcome rules, and appended to the sink when a session closes.
   Its watermark delay is a second longer than ``delay``, so it never drops
   an accepted reading nor reopens an emitted session.

:func:`flush` closes all open sessions at the end of a finite input.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podtrail.operators.ordered import running, time_bucket
from podtrail.operators.outcomes import completion_aggregate, outcome_columns, startup_aggregate, with_decisions
from podtrail.schemas import DEFAULT_STARTUP_TIMEOUT_S, POD_OBSERVATIONS
from podtrail.sources.tables import read_table, write_table

DEFAULT_DELAY = "10 minutes"
DEFAULT_GAP = "10 minutes"
# Run id of the far-future reading that closes every open session at end of input.
FLUSH_RUN_ID = -(2**63)
FLUSH_BATCH_ID = 2**62
_INGEST_BUCKET_S = 1.0
_LOG = T.StructType([T.StructField("max_observed_micros", T.LongType()), T.StructField("batch_id", T.LongType())])


def _interval_micros(spark: SparkSession, interval: str) -> int:
    return spark.sql(f"SELECT unix_micros(timestamp_micros(0) + INTERVAL {interval}) AS m").first()["m"]


def _decided(readings: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    return with_decisions(readings, timeout_s, keep=("run_id", "observed_at"))


def _accepted_schema(spark: SparkSession) -> T.StructType:
    return _decided(spark.createDataFrame([], POD_OBSERVATIONS)).schema.add("batch_id", T.LongType())


def _per_instant(batch: DataFrame) -> DataFrame:
    """The span of observed_at among the readings ingested at the same instant."""
    return batch.groupBy("ingested_at").agg(F.max("observed_at").alias("_newest"), F.min("observed_at").alias("_oldest"))


def _late_limits(instants: DataFrame, earlier_max: int | None, delay_micros: int) -> DataFrame:
    """The instants at which late readings came, with the least observed_at in microseconds that was on time then."""
    scanned = running(
        instants, [], [F.col("ingested_at")], time_bucket("ingested_at", _INGEST_BUCKET_S),
        F.col("_newest"), "max", "before", "_before",
    )
    if earlier_max is not None:
        scanned = scanned.withColumn("_before", F.greatest("_before", F.timestamp_micros(F.lit(earlier_max))))
    limits = scanned.select("ingested_at", "_oldest", (F.unix_micros("_before") - F.lit(delay_micros)).alias("_limit"))
    return limits.where(F.unix_micros("_oldest") < F.col("_limit")).drop("_oldest")


def _on_time(batch: DataFrame, limits: DataFrame) -> DataFrame:
    placed = batch.where(F.col("ingested_at").isNotNull() & F.col("observed_at").isNotNull())
    met = F.col("_limit").isNull() | (F.unix_micros("observed_at") >= F.col("_limit"))
    return placed.join(limits, "ingested_at", "left").where(met).drop("_limit")


def accept_on_time(batch: DataFrame, earlier_max: int | None, delay_micros: int) -> DataFrame:
    """Readings of one batch that are not late, given the largest observed_at of earlier batches in microseconds.

    Readings with equal ingested_at do not count as earlier than each other.
    """
    return _on_time(batch, _late_limits(_per_instant(batch), earlier_max, delay_micros))


def _earlier_maximum(spark: SparkSession, log_uri: str, batch_id: int) -> int | None:
    """Largest observed_at of all batches before ``batch_id``, in microseconds; only the first batch has none before it."""
    if batch_id == 0:
        return None
    entry = read_table(spark, f"{log_uri}/{(batch_id - 1) % 2}", "parquet", _LOG).where(F.col("batch_id") == batch_id - 1).first()
    if entry is None:
        raise ValueError(f"{log_uri} holds no entry for batch {batch_id - 1}; without it late readings cannot be told")
    return entry["max_observed_micros"]


def start_lateness_filter(
    readings: DataFrame,
    accepted_uri: str,
    log_uri: str,
    checkpoint_uri: str,
    delay: str = DEFAULT_DELAY,
    timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S,
) -> StreamingQuery:
    """Start the stage that writes what the on-time readings of a reading stream decide to ``accepted_uri``."""
    spark = readings.sparkSession
    delay_micros = _interval_micros(spark, delay)

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier_max = _earlier_maximum(spark, log_uri, batch_id)
        # Lateness is told from the two times alone, which are read first and kept. Few instants have late readings;
        # once they are counted, Spark knows their size and sends them to the readings, which then need no shuffle.
        instants = _per_instant(batch).persist(StorageLevel.MEMORY_AND_DISK)
        limits = _late_limits(instants, earlier_max, delay_micros).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            limits.count()
            accepted = _decided(_on_time(batch, limits), timeout_s).withColumn("batch_id", F.lit(batch_id).cast("long"))
            write_table(
                accepted, accepted_uri, "parquet", "overwrite", partition_by=["batch_id"], partitionOverwriteMode="dynamic"
            )
            largest = F.greatest(F.max(F.unix_micros("_newest")), F.lit(earlier_max).cast("long"))
            entry = instants.agg(largest.alias("max_observed_micros")).withColumn("batch_id", F.lit(batch_id).cast("long"))
            # A replayed batch overwrites its own entry and finds its predecessor's beside it.
            write_table(entry, f"{log_uri}/{batch_id % 2}", "parquet", "overwrite")
        finally:
            limits.unpersist()
            instants.unpersist()

    return (
        readings.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_uri)
        .start()
    )


def session_outcomes(
    readings: DataFrame,
    timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S,
    delay: str = DEFAULT_DELAY,
    gap: str = DEFAULT_GAP,
) -> DataFrame:
    """Per run session: its span and the run outcome rules applied to the session's readings alone.

    Works on a streaming or a batch DataFrame of readings.
    """
    return _sessions(_decided(readings, timeout_s), delay, gap)


def _sessions(decided: DataFrame, delay: str, gap: str) -> DataFrame:
    session = F.session_window("observed_at", gap)
    if decided.isStreaming:
        decided = decided.withWatermark("observed_at", f"{delay} 1 second")
    return (
        decided.groupBy("run_id", session.alias("_session"))
        .agg(startup_aggregate(), completion_aggregate())
        .select(
            "run_id",
            F.col("_session")["start"].alias("session_start"),
            F.col("_session")["end"].alias("session_end"),
            *outcome_columns(),
        )
    )


def start_session_outcomes(
    spark: SparkSession,
    accepted_uri: str,
    sink_uri: str,
    checkpoint_uri: str,
    delay: str = DEFAULT_DELAY,
    gap: str = DEFAULT_GAP,
) -> StreamingQuery:
    """Start the stage that appends closed sessions to the Parquet sink (exactly once via its log)."""
    accepted = spark.readStream.schema(_accepted_schema(spark)).parquet(accepted_uri).drop("batch_id")
    sessions = _sessions(accepted, delay, gap)
    return (
        sessions.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_uri)
        .option("path", sink_uri)
        .start()
    )


def flush(spark: SparkSession, accepted_uri: str, n: int = 0) -> None:
    """Append far-future reading number ``n``; two of them, each processed in its own micro-batch,
    move the session stage's watermark past every session and then emit them all."""
    known = {
        "run_id": F.lit(FLUSH_RUN_ID), "observed_at": F.lit("9999-01-01 00:00:00").cast("timestamp"), "batch_id": F.lit(FLUSH_BATCH_ID + n)
    }
    row = spark.range(0, 1, 1, 1).select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in _accepted_schema(spark)]
    )
    write_table(row, accepted_uri, "parquet", "append", partition_by=["batch_id"])


def read_sessions(spark: SparkSession, sink_uri: str) -> DataFrame:
    """The committed sessions of the sink, without the flush run."""
    return spark.read.parquet(sink_uri).where(F.col("run_id") != F.lit(FLUSH_RUN_ID))
