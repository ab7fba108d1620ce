"""Places where a run's phases follow a pattern: one phase, then others, then a phase again."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podtrail.operators.ordered import previous_row, running, running_sums, time_bucket
from podtrail.workspace import materialized

PATTERN_BUCKET_S = 3600.0


def phase_interruptions(
    obs: DataFrame, opening: str, closing: str, never_between: Collection[str] = (), bucket_s: float = PATTERN_BUCKET_S
) -> DataFrame:
    """One row for each series of readings between a reading in ``opening`` and the next one in ``closing``.

    At least one reading stands between them, and none of those has the phase ``opening``, ``closing``
    or one of ``never_between``; a missing phase may. The closing reading may open the next match.
    Readings are ordered by observed_at, then obs_id; copies count once. Readings are numbered and
    compared in time buckets, so a run with very many of them is spread over tasks.
    """
    keys, order, bucket = ["run_id"], ["observed_at", "obs_id"], time_bucket("observed_at", bucket_s)
    readings = obs.select("run_id", "obs_id", "observed_at", "phase")
    numbered = materialized(running(readings, keys, [F.col(c) for c in order], bucket, F.lit(1), "sum", "upto", "place", ["obs_id"]))
    ends = numbered.where(F.col("phase").isin({opening, closing, *never_between}))
    ends = previous_row(ends, keys, order, ["phase", "place"], bucket)
    matches = ends.where((F.col("phase") == closing) & (F.col("prev.phase") == opening) & (F.col("place") > F.col("prev.place") + 1))
    matches = materialized(matches.select("run_id", *order, (F.col("prev.place") + 1).alias("place"), (F.col("place") - F.col("prev.place") - 1).alias("readings")))
    counted = running_sums(matches, keys, order, bucket, {"occurrence": F.lit(1)})
    first = numbered.select("run_id", "place", F.col("observed_at").alias("lost_at"))
    return counted.join(first, ["run_id", "place"]).select("run_id", "occurrence", "lost_at", F.col("observed_at").alias("back_at"), "readings")
