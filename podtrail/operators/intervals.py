"""Which intervals hold a point in time, without pairing points and intervals.

Intervals add one where they begin and take it back where they end, so a running
count over their ends and the points tells how many intervals hold each
point. The sum of the open intervals' ids names the interval where there is only one.
The scan is cut into time buckets, so neither a long interval nor a common key ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podtrail.operators.ordered import running_sums, time_bucket

INTERVAL_BUCKET_S = 6 * 3600.0


def holding(points: DataFrame, intervals: DataFrame, key: str, bucket_s: float = INTERVAL_BUCKET_S) -> DataFrame:
    """(id, n, only) for each of the ``points`` (key, id, at).

    ``n`` counts the ``intervals`` (key, id, start, end) with an equal key that
    have started at ``at`` and not ended yet; ``only`` is the id of the
    interval if there is just one. Intervals that end no later than they start hold no point.
    """
    real = intervals.where(F.col("start") < F.col("end"))
    ends = real.select(
        key, F.lit(0).alias("kind"), "id",
        F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))),
    )
    asked = points.select(key, F.lit(1).alias("kind"), "id", "at", F.lit(0).alias("step"))
    # Ids are summed as decimals, because many large ones may be open at a time.
    opened = {"n": F.col("step").cast("long"), "ids": (F.col("id").cast("decimal(19,0)") * F.col("step")).cast("decimal(28,0)")}
    found = running_sums(ends.unionByName(asked), [key], ["at", "kind", "id", "step"], time_bucket("at", bucket_s), opened)
    return found.where(F.col("kind") == 1).select("id", "n", F.when(F.col("n") == 1, F.col("ids").cast("long")).alias("only"))
