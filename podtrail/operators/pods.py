"""Reports over pods: executors per application, orphaned executors and how long executors live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podtrail.functions.time import MICROS_PER_SECOND, micros_between
from podtrail.schemas import APPLICATION_NAME_LABEL, DRIVER_ROLE, EXECUTOR_ROLE, ROLE_LABEL, TERMINAL_PHASES


def _role_and_app(pods: DataFrame) -> DataFrame:
    return pods.withColumn("_role", F.try_element_at(F.col("labels"), F.lit(ROLE_LABEL))).withColumn(
        "application_name", F.try_element_at(F.col("labels"), F.lit(APPLICATION_NAME_LABEL))
    )


def _drivers(pods: DataFrame) -> DataFrame:
    # One row per (namespace, application_name) that has a driver pod.
    return (
        _role_and_app(pods)
        .where(F.col("_role") == F.lit(DRIVER_ROLE))
        .where(F.col("application_name").isNotNull())
        .select("namespace", F.col("application_name").alias("_app"))
        .distinct()
    )


def executors_per_application(pods: DataFrame) -> DataFrame:
    """Executor pods per (namespace, application_name label) and whether a driver pod of it exists."""
    executors = (
        _role_and_app(pods)
        .where(F.col("_role") == F.lit(EXECUTOR_ROLE))
        .groupBy("namespace", "application_name")
        .agg(F.count("*").alias("executors"))
    )
    drivers = _drivers(pods).withColumn("_has", F.lit(True))
    cond = (executors["namespace"] == drivers["namespace"]) & (
        executors["application_name"] == drivers["_app"]
    )
    return executors.join(drivers, cond, "left").select(
        executors["namespace"],
        executors["application_name"],
        "executors",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_driver"),
    )


def orphan_executor_pods(pods: DataFrame) -> DataFrame:
    """Executor pods with no driver pod of the same namespace and application_name label."""
    executors = _role_and_app(pods).where(F.col("_role") == F.lit(EXECUTOR_ROLE))
    drivers = _drivers(pods)
    cond = (executors["namespace"] == drivers["namespace"]) & (executors["application_name"] == drivers["_app"])
    return executors.join(drivers, cond, "left_anti").select(
        "run_id", "namespace", "name", "application_name", "created_at"
    )


def executor_lifetimes(lifetimes: DataFrame, obs: DataFrame) -> DataFrame:
    """Per namespace and application: executor pods, how long they lived, and how long they outlived their driver.

    A driver's end is its last reading, and known only if one of its readings has a terminal phase.
    """
    drivers = obs.groupBy(F.col("run_id").alias("driver_run_id")).agg(
        F.max("observed_at").alias("last"), F.max(F.col("phase").isin(*TERMINAL_PHASES)).alias("ended")
    ).where("ended").select("driver_run_id", F.col("last").alias("driver_end"))
    executors = lifetimes.where(F.try_element_at("labels", F.lit(ROLE_LABEL)) == F.lit(EXECUTOR_ROLE)).select(
        "driver_run_id", "namespace", F.try_element_at("labels", F.lit(APPLICATION_NAME_LABEL)).alias("application_name"),
        "created_at", F.coalesce("deleted_at", "last_seen_at").alias("end"),
    )
    joined = executors.join(drivers, "driver_run_id", "left").withColumn("over", micros_between("end", "driver_end"))
    outlived = F.when(F.col("over") > 0, F.col("over"))
    # Whole microseconds sum exactly, so means do not depend on summation order.
    second = F.lit(float(MICROS_PER_SECOND))
    return joined.groupBy("namespace", "application_name").agg(
        F.count("*").alias("executors"),
        (F.avg(micros_between("end", "created_at")) / second).alias("mean_lifetime_s"),
        F.count("driver_end").alias("measured"),
        F.count(outlived).alias("outliving"),
        (F.avg(outlived) / second).alias("mean_outlived_s"),
        (F.max(outlived) / second).alias("max_outlived_s"),
    )
