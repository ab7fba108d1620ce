"""An outcome table that merges replace in part: only the buckets with changed runs are rewritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podtrail.operators.outcomes import run_outcomes
from podtrail.schemas import DEFAULT_STARTUP_TIMEOUT_S
from podtrail.sources.tables import read_table, write_table
from podtrail.workspace import materialized

BUCKETS = 64
OUTCOME_COLUMNS = ("run_id", "outcome", "decided_at", "detail")
_STORED = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("outcome", T.StringType()), T.StructField("decided_at", T.TimestampType()),
    T.StructField("detail", T.StringType()), T.StructField("bucket", T.StringType()),
])


def _bucket(buckets: int) -> Column:
    """The folder of a run, such as ``5-of-64``: the name tells later merges how many there are."""
    return F.concat(F.pmod(F.xxhash64("run_id"), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def _write(rows: DataFrame, table_uri: str, **options: str) -> None:
    write_table(rows.repartition("bucket"), table_uri, partition_by=["bucket"], **options)


def write_outcome_table(outcomes: DataFrame, table_uri: str, buckets: int = BUCKETS) -> None:
    """A new outcome table (run_id, outcome, decided_at, detail) in ``buckets`` folders by run, replacing one that is there."""
    _write(outcomes.select(*OUTCOME_COLUMNS, _bucket(buckets).alias("bucket")), table_uri)


def read_outcome_table(spark: SparkSession, table_uri: str) -> DataFrame:
    return read_table(spark, table_uri, "parquet", _STORED).select(*OUTCOME_COLUMNS)


def merge_into_outcome_table(
    spark: SparkSession, table_uri: str, obs: DataFrame, new_readings: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S
) -> list[str]:
    """Brings the runs of ``new_readings`` up to date in the table at ``table_uri``; returns the buckets that it rewrote.

    Each of these runs gets its outcome over all its readings in ``obs``, which include the new ones. All other
    rows stay as they are, whatever rules decided them. Buckets in which no row changes keep their files, so a repeated or
    empty batch leaves the whole table alone. The new content of a bucket is complete in a checkpoint before the old files are
    replaced; one merge at a time may write to a table.
    """
    stored = read_table(spark, table_uri, "parquet", _STORED)
    known = stored.select("bucket").first()
    buckets = int(known["bucket"].rpartition("-")[2]) if known else BUCKETS
    touched = new_readings.select("run_id").distinct()
    # Aggregating before the join keeps a run with very many readings out of one task.
    fresh = materialized(run_outcomes(obs, timeout_s).join(touched, "run_id", "left_semi").withColumn("bucket", _bucket(buckets)))
    values = [F.struct(*OUTCOME_COLUMNS).alias(name) for name in ("new", "old")]
    compared = fresh.select("run_id", "bucket", values[0]).join(stored.select("run_id", values[1]), "run_id", "left")
    changed = compared.where(~F.col("new").eqNullSafe(F.col("old"))).select("bucket").distinct()
    # At most one name per bucket of the table comes to the driver.
    names = sorted(row["bucket"] for row in changed.collect())
    if names:
        rewritten = F.col("bucket").isin(names)
        kept = stored.where(rewritten).join(fresh.select("run_id"), "run_id", "left_anti")
        merged = materialized(kept.select(*OUTCOME_COLUMNS, "bucket").unionByName(fresh.where(rewritten)))
        _write(merged, table_uri, partitionOverwriteMode="dynamic")
    return names
