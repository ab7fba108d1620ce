"""Reports over the submission log: bad names, duplicates, label use, id collisions, resources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podtrail.functions import labels as L
from podtrail.functions.naming import is_valid_name
from podtrail.functions.quantities import parse_quantity
from podtrail.operators.labels import with_selector
from podtrail.schemas import NAMESPACE_LABEL, RESERVED_LABEL_KEYS


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose application name or namespace breaks the pod-name rules (no trimming)."""
    bad_name = ~is_valid_name("application_name")
    bad_namespace = ~is_valid_name("namespace")
    return requests.select(
        "request_id",
        "application_name",
        "namespace",
        bad_name.alias("bad_name"),
        bad_namespace.alias("bad_namespace"),
    ).where(F.col("bad_name") | F.col("bad_namespace"))


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Groups of two or more requests with the same namespace and selector (they would share a pod)."""
    return (
        with_selector(requests)
        .groupBy("namespace", "selector")
        .agg(
            F.count("*").alias("requests"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
        .where(F.col("requests") >= 2)
    )


def namespace_label_overrides(requests: DataFrame) -> DataFrame:
    """Requests whose user labels hold a reserved key; keys sorted, and whether the namespace label differs."""
    reserved = F.array(*[F.lit(k) for k in RESERVED_LABEL_KEYS])
    keys = F.array_sort(F.filter(F.map_keys("user_labels"), lambda k: F.array_contains(reserved, k)))
    ns_label = F.try_element_at(F.col("user_labels"), F.lit(NAMESPACE_LABEL))
    differs = F.coalesce(ns_label != F.col("namespace"), F.lit(False))
    return (
        requests.where(F.col("user_labels").isNotNull())
        .select("request_id", keys.alias("keys"), differs.alias("namespace_differs"))
        .where(F.size("keys") > 0)
    )


def user_label_key_usage(requests: DataFrame) -> DataFrame:
    """Per user label key: requests holding it and its number of distinct values."""
    entries = requests.select("request_id", F.explode("user_labels").alias("key", "value"))
    return entries.groupBy("key").agg(
        F.count("*").alias("requests"), F.count_distinct("value").alias("distinct_values")
    )


def fingerprint_collisions(requests: DataFrame) -> DataFrame:
    """Fingerprints carried by two or more distinct label sets (before the id label is added)."""
    df = requests.select(L.run_labels("application_name", "namespace", "user_labels").alias("labels"))
    df = df.select(L.fingerprint("labels").alias("fingerprint"), L.selector("labels").alias("label_set"))
    return (
        df.groupBy("fingerprint")
        .agg(F.count_distinct("label_set").alias("label_sets"), F.count("*").alias("requests"))
        .where(F.col("label_sets") >= 2)
    )


def resource_requests_by_namespace(requests: DataFrame) -> DataFrame:
    """Per namespace: requests, total CPU cores and memory bytes of parsable amounts, unparsable requests."""
    cpu = parse_quantity("cpu_request")
    mem = parse_quantity("memory_request")
    return (
        requests.select("namespace", cpu.alias("cpu"), mem.alias("mem"))
        .groupBy("namespace")
        .agg(
            F.count("*").alias("requests"),
            F.coalesce(F.sum("cpu"), F.lit(0.0)).alias("total_cpu"),
            F.coalesce(F.sum("mem"), F.lit(0.0)).alias("total_memory_bytes"),
            F.count(F.when(F.col("cpu").isNull() | F.col("mem").isNull(), 1)).alias("unparsable"),
        )
    )
