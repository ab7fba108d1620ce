"""Pods found by any set of labels, whatever other labels they have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podtrail.functions.labels import selector


def pods_by_selector(selectors: DataFrame, pods: DataFrame) -> DataFrame:
    """(namespace, selector, run_id, name) for every pod that carries all labels of a selector in its namespace.

    ``selectors`` holds namespace and ``labels``; empty maps and maps with a null value select nothing, equal
    selectors count once. Each selector is looked up by the one of its labels that the fewest
    pods of the namespace carry, and only pods found by it are tested for the others; so a label that
    most pods have is a key only for selectors that ask for nothing rarer.
    """
    asked = selectors.where((F.size("labels") > 0) & ~F.exists(F.map_values("labels"), lambda v: v.isNull()))
    asked = asked.select("namespace", F.array_sort(F.map_entries("labels")).alias("wanted")).distinct()
    asked = asked.withColumn("selector", selector(F.map_from_entries("wanted")))
    each = asked.select("namespace", "selector", "wanted", F.inline("wanted"))
    carried = pods.select("namespace", "run_id", "name", "labels", F.explode("labels"))
    frequency = carried.groupBy("namespace", "key", "value").agg(F.count("*").alias("carriers"))
    # A selector with a label that no pod carries fits none: its labels must all be found.
    counted = each.join(frequency, ["namespace", "key", "value"])
    every = Window.partitionBy("namespace", "wanted")
    ranked = counted.withColumns({
        "found": F.count("*").over(every), "rank": F.row_number().over(every.orderBy("carriers", "key"))
    }).where((F.col("rank") == 1) & (F.col("found") == F.size("wanted")))
    rarest = ranked.select("namespace", "key", "value", "selector", "wanted")
    fits = F.forall("wanted", lambda e: F.coalesce(F.try_element_at(F.col("labels"), e["key"]) == e["value"], F.lit(False)))
    return rarest.join(carried, ["namespace", "key", "value"]).where(fits).select("namespace", "selector", "run_id", "name")
