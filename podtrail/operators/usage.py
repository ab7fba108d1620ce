"""What pods reserved while they existed: chargeback by team and peaks by namespace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.functions.quantities import parse_quantity
from podtrail.functions.time import MICROS_PER_DAY, micros_between, utc_date
from podtrail.operators.ordered import running_sums, time_bucket
from podtrail.schemas import TERMINAL_PHASES
from podtrail.workspace import materialized

TEAM_LABEL = "team"
BYTES_PER_GIB = 1 << 30
MICROS_PER_HOUR = 3_600_000_000
PEAK_BUCKET_S = 3600.0
# Amounts as decimals, so that sums are exact and do not depend on their order.
_AMOUNT = "decimal(26,6)"


def reservations(lifetimes: DataFrame, obs: DataFrame) -> DataFrame:
    """Each pod with the time and the amounts that it reserved: ``start``, ``end``, ``cores`` and ``memory`` (null if unknown).

    A pod holds its requests from its creation until it was deleted, or last seen where that is unknown,
    and never longer than until its run finished. Pods that reserved no time are left out.
    """
    finished = obs.where(F.col("phase").isin(*TERMINAL_PHASES)).groupBy("run_id").agg(F.min("observed_at").alias("finished_at"))
    end = F.least(F.coalesce("deleted_at", "last_seen_at"), F.col("finished_at"))
    amounts = {name: parse_quantity(f"{request}_request").try_cast(_AMOUNT) for name, request in (("cores", "cpu"), ("memory", "memory"))}
    held = lifetimes.join(finished, "run_id", "left").withColumns({"start": F.col("created_at"), "end": end, **amounts})
    return held.where(F.col("start") < F.col("end")).select("run_id", "driver_run_id", "namespace", "labels", "start", "end", "cores", "memory")


def by_day(reserved: DataFrame) -> DataFrame:
    """Reservations cut at UTC midnights: one row per day with its ``day``, ``start`` and ``end``."""
    first, last = (F.floor((F.unix_micros(c) - less) / F.lit(MICROS_PER_DAY)).cast("long") for c, less in (("start", 0), ("end", 1)))
    cut = reserved.withColumn("_day", F.explode(F.sequence(first, last)))
    midnight = F.timestamp_micros(F.col("_day") * F.lit(MICROS_PER_DAY))
    after = F.timestamp_micros((F.col("_day") + 1) * F.lit(MICROS_PER_DAY))
    return cut.withColumns({"start": F.greatest("start", midnight), "end": F.least("end", after), "day": utc_date(midnight)}).drop("_day")


def usage_by_team(lifetimes: DataFrame, obs: DataFrame) -> DataFrame:
    """Per UTC day and team: pods that reserved time, their core-hours and GiB-hours, and how many had an unknown amount.

    A pod belongs to the team of its label or, without one, of its driver's label. Unknown amounts add nothing.
    """
    team = F.try_element_at(F.col("labels"), F.lit(TEAM_LABEL))
    drivers = lifetimes.select(F.col("run_id").alias("driver_run_id"), team.alias("driver_team")).where("driver_team IS NOT NULL")
    reserved = reservations(lifetimes, obs).withColumn("team", team).drop("labels").join(drivers, "driver_run_id", "left")
    held = micros_between("end", "start").cast("decimal(11,0)")

    def hours(amount: str, unit: int) -> Column:
        return F.coalesce(F.sum(F.col(amount) * held).cast("double"), F.lit(0.0)) / F.lit(float(MICROS_PER_HOUR)) / F.lit(float(unit))

    return by_day(reserved.withColumn("team", F.coalesce("team", "driver_team"))).groupBy("day", "team").agg(
        F.count("*").alias("pods"),
        hours("cores", 1).alias("core_hours"),
        hours("memory", BYTES_PER_GIB).alias("memory_gib_hours"),
        F.count_if(F.col("cores").isNull() | F.col("memory").isNull()).alias("unpriced"),
    )


def capacity_peaks(lifetimes: DataFrame, obs: DataFrame, bucket_s: float = PEAK_BUCKET_S) -> DataFrame:
    """Per UTC day and namespace: the most cores and GiB of memory reserved at one instant, and when that was first reached.

    Rows without a namespace hold the peaks over all namespaces together. A pod that ends when another starts does not overlap it.
    Reserved amounts change only where a pod starts or ends; the changes of each instant are summed
    first, and running totals over them are cut into time buckets, so the total of all pods is no single task.
    """
    pieces = by_day(reservations(lifetimes, obs).select("namespace", "start", "end", "cores", "memory"))
    steps = pieces.select(
        "day", "namespace",
        *[F.coalesce(c, F.lit(0).cast(_AMOUNT)).alias(c) for c in ("cores", "memory")],
        F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))),
    )
    amounts = [F.sum(F.col(c) * F.col("step")).cast("decimal(38,6)").alias(c) for c in ("cores", "memory")]
    named = steps.groupBy("day", "namespace", "at").agg(F.sum("step").alias("pods"), *amounts)
    every = named.groupBy("day", "at").agg(*[F.sum(c).cast(named.schema[c].dataType).alias(c) for c in ("pods", "cores", "memory")])
    changes = materialized(named.unionByName(every.withColumn("namespace", F.lit(None).cast("string"))))
    totals = {f"all_{c}": F.col(c) for c in ("pods", "cores", "memory")}
    held = running_sums(changes, ["day", "namespace"], ["at"], time_bucket("at", bucket_s), totals).where("all_pods > 0")

    def peak(amount: str) -> Column:
        # The largest amount first, and of equal ones the earliest.
        return F.max(F.struct(F.col(f"all_{amount}"), (-F.unix_micros("at")).alias("before")))

    peaks = held.groupBy("day", "namespace").agg(peak("cores").alias("c"), peak("memory").alias("m"))
    return peaks.select(
        "day", "namespace",
        F.col("c.all_cores").cast("double").alias("peak_cores"), F.timestamp_micros(-F.col("c.before")).alias("cores_at"),
        (F.col("m.all_memory").cast("double") / F.lit(float(BYTES_PER_GIB))).alias("peak_memory_gib"), F.timestamp_micros(-F.col("m.before")).alias("memory_at"),
    )
