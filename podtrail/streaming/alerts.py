"""Live alerts on runs that let a deadline pass, raised by the clock of all runs.

A run that went silent sends nothing that could raise its own alert. The clock is therefore
the latest event of any run. Spark keeps the facts of each run as streaming state,
without a watermark, so no event is ever too late. What remains is a table of the runs whose deadline
is not met so far: every micro-batch compares it with the clock, merges
the runs that changed, and logs the alerts that this raises, updates or withdraws.

The table and the clock are kept for the last two batches. A batch that is replayed after a failure finds its
predecessor's beside its own and writes the same alerts again under the same batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podtrail.sources.tables import read_table, write_table

RAISED = "RAISED"
UPDATED = "UPDATED"
WITHDRAWN = "WITHDRAWN"

_CLOCK = T.StructType([T.StructField("micros", T.LongType()), T.StructField("batch_id", T.LongType())])


def alert_log(told: T.StructType) -> T.StructType:
    """The columns of an alert log: what each alert tells, what happened to it and in which batch."""
    return T.StructType([*told, T.StructField("change", T.StringType()), T.StructField("batch_id", T.LongType())])


def _kept(facts: T.StructType) -> T.StructType:
    return T.StructType([*facts, T.StructField("unmet", T.BooleanType()), T.StructField("overdue", T.BooleanType()), T.StructField("change", T.StringType())])


def merged(known: DataFrame, changed: DataFrame, facts: Sequence[str]) -> DataFrame:
    """The runs of ``known`` with those of ``changed`` put in their place: the ``facts`` of each, and ``old``, its row in ``known``."""
    old, new = (df.select(F.struct(*df.columns).alias(name), F.col("run_id").alias(f"{name}_id")) for df, name in ((known, "old"), (changed, "new")))
    now = F.when(F.col("new_id").isNotNull(), F.struct(*[F.col(f"new.{f}") for f in facts])).otherwise(F.struct(*[F.col(f"old.{f}") for f in facts]))
    return old.join(new, F.col("old_id") == F.col("new_id"), "full").select("old", now.alias("now")).select("old", "now.*")


def judged(runs: DataFrame, told: Sequence[str], clock_micros: int) -> DataFrame:
    """What each run's alert does at this clock, for :func:`merged` runs with ``unmet``: whether their deadline is not met so far.

    ``overdue`` runs are unmet and past their deadline; ``change`` is RAISED, UPDATED or WITHDRAWN, or null if
    the alert stays as it is, which depends on the ``told`` columns. Other runs are left out.
    """
    overdue = F.coalesce(F.col("unmet") & (F.unix_micros("deadline") < F.lit(clock_micros)), F.lit(False))
    before = F.coalesce(F.col("old.overdue"), F.lit(False))
    same = F.lit(True)
    for name in told:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(name))
    change = (
        F.when(F.col("overdue") & ~before, F.lit(RAISED))
        .when(~F.col("overdue") & before, F.lit(WITHDRAWN))
        .when(F.col("overdue") & ~same, F.lit(UPDATED))
    )
    return runs.withColumn("overdue", overdue).withColumn("change", change).where(F.col("unmet") | F.col("change").isNotNull())


def _earlier(spark: SparkSession, state_uri: str, batch_id: int, kept: T.StructType) -> tuple[DataFrame, int | None]:
    """The unmet runs and the clock after the batch before this one; only the first batch has none before it."""
    if batch_id == 0:
        return spark.createDataFrame([], kept), None
    slot = (batch_id - 1) % 2
    entry = read_table(spark, f"{state_uri}/clock/{slot}", "parquet", _CLOCK).where(F.col("batch_id") == batch_id - 1).first()
    if entry is None:
        raise ValueError(f"{state_uri} does not hold the state after batch {batch_id - 1}; without it alerts would be lost")
    return read_table(spark, f"{state_uri}/runs/{slot}", "parquet", kept).where("unmet"), entry["micros"]


def start_alerts(
    updates: DataFrame, facts: T.StructType, told: T.StructType, unmet: Column | Callable[[DataFrame, DataFrame, int], DataFrame],
    alerts_uri: str, state_uri: str, checkpoint_uri: str,
) -> StreamingQuery:
    """Start logging to ``alerts_uri`` which runs are past their deadline; :func:`standing_alerts` reads the log.

    ``updates`` is a stream of the runs that changed: their ``facts``, which include run_id and deadline, and
    ``seen_at``, which moves the clock; rows without a run_id do only that. ``unmet`` tells whether a deadline
    is not met so far: a condition on the facts, or a function that adds it as a column to the merged runs, given the batch and its id.
    """
    spark, kept, names = updates.sparkSession, _kept(facts), told.fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        known, clock = _earlier(spark, state_uri, batch_id, kept)
        # Read more than once, for the clock and for the merge, so the stream's own plan runs only here.
        write_table(batch, f"{state_uri}/batch")
        batch = read_table(spark, f"{state_uri}/batch", "parquet", batch.schema)
        latest = batch.agg(F.max(F.unix_micros("seen_at")).alias("micros")).first()["micros"]
        clock = max(m for m in (clock, latest, -(2**63)) if m is not None)
        runs = merged(known, batch.where(F.col("run_id").isNotNull()), facts.fieldNames())
        runs = runs.withColumn("unmet", unmet) if isinstance(unmet, Column) else unmet(runs, batch, batch_id)
        state = f"{state_uri}/runs/{batch_id % 2}"
        write_table(judged(runs, names, clock).select(*kept.fieldNames()), state)
        changes = read_table(spark, state, "parquet", kept).where(F.col("change").isNotNull())
        changes = changes.select(*names, "change", F.lit(batch_id).cast("long").alias("batch_id"))
        write_table(changes, alerts_uri, partition_by=["batch_id"], partitionOverwriteMode="dynamic")
        write_table(spark.createDataFrame([(clock, batch_id)], _CLOCK), f"{state_uri}/clock/{batch_id % 2}")

    return updates.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint_uri).start()


def standing_alerts(spark: SparkSession, alerts_uri: str, told: T.StructType) -> DataFrame:
    """The ``told`` columns of the runs whose alert stands: the last word on each run in the log."""
    names = told.fieldNames()
    latest = F.max_by(F.struct("change", *names), "batch_id")
    last = read_table(spark, alerts_uri, "parquet", alert_log(told)).groupBy("run_id").agg(latest.alias("last")).select("last.*")
    return last.where(F.col("change") != WITHDRAWN).select(*names)
