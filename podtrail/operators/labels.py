"""Pod labels of a submission: defaults plus user labels, the pod id, and the lookup selector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podtrail.functions import labels as L


def with_run_labels(requests: DataFrame) -> DataFrame:
    """Adds ``labels``: application_name, namespace and spark-role=driver, overridden by user labels."""
    return requests.withColumn("labels", L.run_labels("application_name", "namespace", "user_labels"))


def with_fingerprint(requests: DataFrame) -> DataFrame:
    """Adds ``fingerprint`` (8 hex digits of a UUIDv5 of the labels) and stores it as the pod id label.

    Builds ``labels`` first when the frame has none. A user value under the
    pod id key is hashed and then replaced, so equal label sets give equal ids.
    """
    df = requests if "labels" in requests.columns else with_run_labels(requests)
    return df.withColumn("fingerprint", L.fingerprint("labels")).withColumn(
        "labels", L.with_pod_id("labels", F.col("fingerprint"))
    )


def with_selector(requests: DataFrame) -> DataFrame:
    """Adds ``selector``: the full label set, pod id included, as sorted ``key=value`` pairs."""
    df = requests if "fingerprint" in requests.columns else with_fingerprint(requests)
    return df.withColumn("selector", L.selector("labels"))
