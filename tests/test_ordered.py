"""The bucketed ordered scan equals a brute-force running aggregate, copies and odd rows included."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podtrail.operators.ordered import running, time_bucket

T0 = dt.datetime(2026, 3, 1)


def _rows(copies: bool):
    rng = random.Random(7)
    rows = []
    for i in range(240):
        key = rng.choice(["a", "b", "c", None])
        # Many rows share a time, so the id decides the order; times span several buckets.
        t = T0 + dt.timedelta(minutes=rng.randrange(0, 400, 7))
        value = rng.choice([None, *range(-5, 20)])
        rows.append((key, t, i, value))
    if copies:
        rows += [r for r in rows if rng.random() < 0.25]
    return rows


def _expected(rows, how, frame):
    agg = {"max": max, "min": min, "sum": sum}[how]
    out = []
    for key in {r[0] for r in rows}:
        group = sorted({r for r in rows if r[0] == key}, key=lambda r: (r[1], r[2]))
        for i, r in enumerate(group):
            window = {"before": group[:i], "upto": group[: i + 1], "after": group[i + 1:]}[frame]
            values = [w[3] for w in window if w[3] is not None]
            result = agg(values) if values else (0 if how == "sum" else None)
            out.append((r[0], r[1], r[2], result))
    return Counter(out)


@pytest.mark.parametrize("how", ["max", "min", "sum"])
@pytest.mark.parametrize("frame", ["before", "upto", "after"])
@pytest.mark.parametrize("copies", [False, True])
def test_running_matches_brute_force(spark, how, frame, copies):
    rows = _rows(copies)
    df = spark.createDataFrame(rows, "k string, t timestamp, id long, v long")
    got = running(
        df, ["k"], [F.col("t"), F.col("id")], time_bucket("t", 1800.0), F.col("v"), how, frame, "r",
        distinct_on=["id"] if copies else (),
    )
    result = Counter(
        (r.k, r.t, r.id, None if r.r is None else int(r.r)) for r in got.select("k", "t", "id", "r").collect()
    )
    assert result == _expected(rows, how, frame)


def test_rows_after_are_read_once(spark):
    """A frame that ends at the last row is computed anew for every row: 60,000 rows of one bucket took minutes."""
    n = 60_000
    df = spark.range(n).select(F.lit("a").alias("k"), F.timestamp_seconds(F.lit(0)).alias("t"), "id")
    got = running(df, ["k"], ["t", "id"], time_bucket("t", 1800.0), F.col("id"), "min", "after", "r")
    assert "unboundedfollowing" not in got._jdf.queryExecution().optimizedPlan().toString().lower()
    assert got.where(F.col("r") == F.col("id") + 1).count() == n - 1
