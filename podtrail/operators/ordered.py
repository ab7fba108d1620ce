"""Running aggregates over ordered groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a run holding a tenth of all readings, or a namespace holding a
third of all runs, becomes one straggler that may not fit in memory. Here
each key is cut into time buckets: the window runs per (key, bucket), and the
contribution of all earlier (or later) buckets comes from a small per-bucket
summary table whose size is the number of (key, bucket) pairs, not the
number of rows. The result equals the unbucketed window exactly, as long as
the bucket column never decreases along the order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podtrail.functions.time import MICROS_PER_SECOND

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def time_bucket(ts: Column | str, seconds: float) -> Column:
    """Index of the ``seconds``-wide epoch-aligned bucket holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(int(seconds * MICROS_PER_SECOND)))


def _combine(how: str, carry: Column, local: Column) -> Column:
    if how == "max":
        return F.greatest(carry, local)
    if how == "min":
        return F.least(carry, local)
    return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    how: str = "max",
    frame: str = "before",
    out: str = "running",
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Adds ``out``: the ``how`` (max, min or sum) of ``value`` over the rows of the same keys.

    ``frame`` is ``"before"`` (rows strictly before in ``order``), ``"upto"``
    (before and the row itself) or ``"after"`` (rows strictly after). Null
    values contribute nothing; null keys form their own group. ``order`` must
    make rows distinct within a key, and ``bucket`` must not decrease along it.
    With ``distinct_on``, rows equal in those columns (and the keys) are kept
    once, in the same shuffle; such copies must be equal in every column.

    The rows are shuffled once, on (keys, bucket), for the window and the
    join with the carried values; the per-bucket summary is pre-aggregated
    map-side, so only one partial row per (task, key, bucket) moves for it.
    """
    agg = _AGGS[how]
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    raw = df.withColumn("_group", group).withColumn("_bucket", bucket)
    d = raw.repartition("_group", "_bucket")
    # A minimum or maximum ignores repeated values, so copies only need removing
    # from the output, which the window pass does itself; a sum needs them
    # removed before it counts.
    copies_in_window = bool(distinct_on) and how in ("max", "min")
    if distinct_on and not copies_in_window:
        d = d.dropDuplicates(["_group", "_bucket", *distinct_on])
    d = d.withColumn("_value", value)
    # Minimums and maximums ignore repeated rows, so their per-bucket summary is
    # aggregated map-side from the unshuffled rows and only the partial
    # results move; a sum over de-duplicated rows needs the de-duplicated input.
    summary_input = d if (distinct_on and how == "sum") else raw.withColumn("_value", value)

    if frame not in ("before", "upto", "after"):
        raise ValueError(f"unknown frame {frame!r}")
    # The rows after a row are those before it in reverse order. Spark adds up a frame that starts at the
    # first row as it goes, but computes one that ends at the last row anew for every row.
    ordered_by, buckets_by = [F.col(c) if isinstance(c, str) else c for c in order], F.col("_c_bucket")
    if frame == "after":
        ordered_by, buckets_by = [c.desc() for c in ordered_by], buckets_by.desc()
    ordered = Window.partitionBy("_group", "_bucket").orderBy(*ordered_by)
    row_window = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow if frame == "upto" else -1)
    bucket_window = Window.partitionBy("_c_group").orderBy(buckets_by).rowsBetween(Window.unboundedPreceding, -1)

    local = d.withColumn("_local", agg("_value").over(row_window))
    if copies_in_window:
        # Copies tie on the whole order, so they are adjacent. The first one is
        # kept: its window holds no copy of itself. Same partitioning and order, so no extra sort.
        same = F.lit(True)
        for c in distinct_on:
            same = same & F.lag(F.col(c)).over(ordered).eqNullSafe(F.col(c))
        has_neighbour = F.lag(F.lit(1)).over(ordered).isNotNull()
        local = local.withColumn("_copy", has_neighbour & same).where(~F.col("_copy")).drop("_copy")
    carry = (
        summary_input.groupBy(F.col("_group").alias("_c_group"), F.col("_bucket").alias("_c_bucket"))
        .agg(agg("_value").alias("_total"))
        .withColumn("_carry", agg("_total").over(bucket_window))
        .drop("_total")
    )
    cond = (F.col("_group") == F.col("_c_group")) & (F.col("_bucket") == F.col("_c_bucket"))
    joined = local.join(carry, cond, "left")
    return joined.withColumn(out, _combine(how, F.col("_carry"), F.col("_local"))).drop(
        "_group", "_bucket", "_value", "_local", "_carry", "_c_group", "_c_bucket"
    )


def running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Adds a column per entry of ``values``: its sum over the rows of the same keys, from the first up to the row itself.

    One bucketed pass for all of them, under the conditions of :func:`running`. ``df`` is read twice.
    """
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    raw = df.withColumns({"_group": group, "_bucket": bucket, **{f"_{name}": value for name, value in values.items()}})
    rows = Window.partitionBy("_group", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_c_group").orderBy("_c_bucket").rowsBetween(Window.unboundedPreceding, -1)
    local = raw.repartition("_group", "_bucket").withColumns({f"_l_{name}": F.sum(f"_{name}").over(rows) for name in values})
    carry = raw.groupBy(F.col("_group").alias("_c_group"), F.col("_bucket").alias("_c_bucket")).agg(
        *[F.sum(f"_{name}").alias(f"_c_{name}") for name in values]
    )
    carry = carry.withColumns({f"_c_{name}": F.sum(f"_c_{name}").over(earlier) for name in values})
    joined = local.join(carry, (F.col("_group") == F.col("_c_group")) & (F.col("_bucket") == F.col("_c_bucket")), "left")
    sums = {name: _combine("sum", F.col(f"_c_{name}"), F.col(f"_l_{name}")) for name in values}
    return joined.select(*df.columns, *[total.alias(name) for name, total in sums.items()])


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    out: str = "prev",
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Adds ``out``: struct of the ``order`` and ``carry`` columns of the previous row of the same keys, or null."""
    value = F.struct(*[F.col(c) for c in list(order) + [c for c in carry if c not in order]])
    return running(df, keys, [F.col(c) for c in order], bucket, value, "max", "before", out, distinct_on)


def next_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    where: Column | None = None,
    out: str = "next",
) -> DataFrame:
    """Adds ``out``: struct of the next row of the same keys (optionally the next one matching ``where``)."""
    value = F.struct(*[F.col(c) for c in list(order) + [c for c in carry if c not in order]])
    if where is not None:
        value = F.when(where, value)
    return running(df, keys, [F.col(c) for c in order], bucket, value, "min", "after", out)
