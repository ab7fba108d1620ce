"""Reading and writing tables on local or object storage (``file://``, ``s3a://``, ...).

Format, mode and partitioning are parameters; nothing is collected to the
driver. Writes go through Spark's commit protocol, so a failed job leaves no
partial output visible and ``overwrite`` replaces earlier content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podtrail.schemas import TABLES

SUPPORTED_FORMATS = ("parquet", "orc", "json", "csv")


def read_table(
    spark: SparkSession,
    uri: str,
    format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read the table stored at ``uri``; with ``schema`` nothing is inferred."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)


def write_table(
    df: DataFrame,
    uri: str,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``df`` to ``uri``; ``partition_by`` columns become Hive-style folders.

    Null partition values land in Spark's default partition and read back as null.
    """
    writer = df.write.format(format).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(uri)


def table_path(base: str, name: str) -> str:
    """Location of a named telemetry table stored as Parquet under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A telemetry table stored as Parquet under ``base``, read with its declared schema."""
    return read_table(spark, table_path(base, name), "parquet", TABLES[name])


def load_observations(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "pod_observations")
