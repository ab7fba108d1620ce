"""Change histories: polled readings condensed into stretches of equal state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podtrail.operators.ordered import next_row, previous_row, running_sums, time_bucket
from podtrail.workspace import materialized

HISTORY_BUCKET_S = 3600.0
STATE = ("phase", "container_statuses", "init_container_statuses")


def _stretches_in_buckets(obs: DataFrame, bucket_s: float) -> DataFrame:
    """Stretches that end with their time bucket: one row each, from a single shuffle of the readings.

    Each holds the state and place of its first reading, the time of its last one and how many readings it has.
    """
    # Null fields are left out of the JSON text, so it tells null from empty lists and nulls equal each other.
    digest = F.sha2(F.to_json(F.struct(*STATE)), 256)
    rows = obs.select("run_id", "obs_id", "observed_at", *STATE, time_bucket("observed_at", bucket_s).alias("bucket"))
    rows = rows.repartition("run_id", "bucket")
    bucket = Window.partitionBy("run_id", "bucket")
    order = bucket.orderBy("observed_at", "obs_id")
    # Copies of a reading tie on the whole order, so they are neighbours.
    rows = rows.withColumn("copy", F.lag("obs_id").over(order).eqNullSafe(F.col("obs_id"))).where(~F.col("copy")).withColumn("digest", digest)
    rows = rows.withColumns({
        "place": F.row_number().over(order),
        "before": F.lag(F.struct("observed_at", "digest")).over(order),
        "end": F.struct(F.max("observed_at").over(bucket).alias("observed_at"), (F.count("*").over(bucket) + 1).alias("place")),
    })
    starts = rows.where(F.col("before").isNull() | (F.col("before.digest") != F.col("digest")))
    following = F.lead(F.struct(F.col("before.observed_at"), F.col("place").cast("long").alias("place"))).over(order)
    return starts.withColumn("end", F.coalesce(following, F.col("end"))).select(
        "run_id", "observed_at", "obs_id", F.col("end.observed_at").alias("last_seen_at"), (F.col("end.place") - F.col("place")).alias("readings"), "digest", *STATE
    )


def state_history(obs: DataFrame, bucket_s: float = HISTORY_BUCKET_S) -> DataFrame:
    """One row per longest series of consecutive readings of a run with equal phase and container statuses.

    Readings are ordered by observed_at, then obs_id; copies count once. ``stretch`` numbers a
    run's stretches from 1, ``valid_to`` is the start of the next one, null for the last. Stretches are first
    formed within time buckets, so a run with very many readings is spread over tasks, and then
    joined where the state went on across buckets.
    """
    parts = materialized(_stretches_in_buckets(obs, bucket_s))
    keys, order, bucket = ["run_id"], ["observed_at", "obs_id"], time_bucket("observed_at", 24 * bucket_s)
    changes = previous_row(parts.select("run_id", *order, "last_seen_at", "readings", "digest"), keys, order, ["digest"], bucket)
    changes = changes.withColumn("starts", F.col("prev").isNull() | (F.col("prev.digest") != F.col("digest")))
    numbered = running_sums(changes, keys, order, bucket, {"stretch": F.col("starts").cast("long")})
    whole = materialized(numbered.groupBy("run_id", "stretch").agg(
        F.min(F.struct(*order)).alias("first"), F.max("last_seen_at").alias("last_seen_at"), F.sum("readings").alias("readings")
    ).select("run_id", "stretch", "first.*", "last_seen_at", "readings"))
    followed = next_row(whole, keys, order, [], bucket)
    states = parts.select("run_id", "obs_id", *STATE)
    return followed.join(states, ["run_id", "obs_id"]).select(
        "run_id", "stretch", F.col("observed_at").alias("valid_from"), F.col("next.observed_at").alias("valid_to"), "last_seen_at", "readings", *STATE
    )
