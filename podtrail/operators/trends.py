"""Startup times kept as small daily summaries that answer percentiles for any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.functions.time import seconds_between, utc_date
from podtrail.operators.outcomes import run_facts
from podtrail.schemas import DEFAULT_STARTUP_TIMEOUT_S, STARTED

# Size of a sketch; at this one ranks are off by about 0.2 % of the runs, however many sketches are merged.
SKETCH_K = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_startup_sketches(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S, k: int = SKETCH_K) -> DataFrame:
    """Per UTC day of the wait start and namespace: the number of started runs and a KLL sketch of their startup seconds."""
    started = run_facts(obs, timeout_s).where(F.col("startup") == F.lit(STARTED))
    seconds = started.select(utc_date("wait_started_at").alias("day"), "namespace", seconds_between("started_at", "wait_started_at").alias("s"))
    return seconds.groupBy("day", "namespace").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("s", F.lit(k)).alias("sketch"))


def _merged() -> list[Column]:
    return [F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")]


def _answered(merged: DataFrame, *keys: str) -> DataFrame:
    return merged.select(*keys, "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def startup_in_period(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Per namespace: started runs and startup percentiles from day ``first`` to day ``last``, both included."""
    days = F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return _answered(sketches.where(days).groupBy("namespace").agg(*_merged()), "namespace")


def startup_trend(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Per day with started runs and namespace: started runs and startup percentiles of the ``days`` days that end with it."""
    reaching = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_later")
    spread = sketches.select("day", "namespace", "n", "sketch", reaching)
    spread = spread.withColumns({"_own": F.col("_later") == 0, "day": F.date_add("day", F.col("_later"))})
    merged = spread.groupBy("day", "namespace").agg(*_merged(), F.max("_own").alias("_own"))
    return _answered(merged.where("_own"), "day", "namespace")
