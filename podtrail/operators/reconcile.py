"""Submissions against the pods that exist: matches, the create/attach decision, leftovers.

Many submissions ask for the same labels. Where only counts or decisions are
wanted, pods are matched with the distinct label sets instead of the single
submissions, so the pairs in between do not multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.operators.labels import with_fingerprint
from podtrail.schemas import AMBIGUOUS, ATTACH, CREATE, FINISHED_OUTCOMES, POD_ID_LABEL

REQUESTS_PER_PORTION = 1000


def _pod_side(pods: DataFrame, *keep: str) -> DataFrame:
    return pods.select(
        F.col("namespace").alias("_pod_namespace"),
        F.try_element_at(F.col("labels"), F.lit(POD_ID_LABEL)).alias("_pod_fingerprint"),
        F.col("labels").alias("_pod_labels"),
        F.col("run_id").alias("_pod_run_id"),
        F.col("name").alias("_pod_name"),
        *[F.col(c).alias(f"_pod_{c}") for c in keep],
    )


def _match_condition() -> Column:
    # The two equalities make this a hash or sort-merge equi-join; the subset
    # test runs only on pairs sharing namespace and stored pod id, and keeps
    # colliding fingerprints from matching different label sets.
    subset = F.forall(
        F.map_entries(F.col("labels")),
        lambda e: F.coalesce(F.try_element_at(F.col("_pod_labels"), e["key"]) == e["value"], F.lit(False)),
    )
    return (
        (F.col("namespace") == F.col("_pod_namespace"))
        & (F.col("fingerprint") == F.col("_pod_fingerprint"))
        & subset
    )


def _requests_with_fingerprint(requests: DataFrame) -> DataFrame:
    return requests if "fingerprint" in requests.columns else with_fingerprint(requests)


def with_label_set(requests: DataFrame) -> DataFrame:
    """Adds ``label_set``, a digest that requests share exactly if namespace and all labels are equal."""
    sorted_labels = F.array_sort(F.map_entries("labels"))
    digest = F.sha2(F.to_json(F.struct(F.col("namespace"), sorted_labels.alias("labels"))), 256)
    return _requests_with_fingerprint(requests).withColumn("label_set", digest)


def pods_of_label_sets(requests: DataFrame, pods: DataFrame, *keep: str) -> DataFrame:
    """(label_set, run_id, name, and the ``keep`` columns of the pod) for every pod that fits a label set.

    ``requests`` comes from :func:`with_label_set`. The fingerprint is a digest of the labels, so a
    pod fits one set, or the few that collide.
    """
    sets = requests.select("label_set", "namespace", "fingerprint", "labels").dropDuplicates(["label_set"])
    return sets.join(_pod_side(pods, *keep), _match_condition(), "inner").select(
        "label_set", F.col("_pod_run_id").alias("run_id"), F.col("_pod_name").alias("name"), *[F.col(f"_pod_{c}").alias(c) for c in keep]
    )


def submission_action(n_matches: Column) -> Column:
    """CREATE without a matching pod, ATTACH with one, AMBIGUOUS with more."""
    return F.when(n_matches == 0, F.lit(CREATE)).when(n_matches == 1, F.lit(ATTACH)).otherwise(F.lit(AMBIGUOUS))


def match_pods(requests: DataFrame, pods: DataFrame) -> DataFrame:
    """(request_id, run_id, name) for every pod in the request's namespace carrying all its labels.

    Pods without a stored pod id (executors, relabelled pods) never match;
    the stored id is compared as is. Pod phase and age do not matter.

    Pods are tested once per distinct label set. A set that many requests share has as many pairs as its
    requests times its pods, so its requests are dealt into portions and each portion meets the pods in a group of its own.
    """
    req = with_label_set(requests).select("request_id", "namespace", "fingerprint", "labels", "label_set")
    crowded = req.groupBy("label_set").agg(F.ceil(F.count("*") / REQUESTS_PER_PORTION).alias("portions")).where(F.col("portions") > 1)
    portions = F.coalesce("portions", F.lit(1))
    asked = req.join(crowded, "label_set", "left").select(
        "request_id", "label_set", F.pmod(F.xxhash64("request_id"), portions).alias("portion")
    )
    found = pods_of_label_sets(req, pods).join(crowded, "label_set", "left").select(
        "label_set", "run_id", "name", F.explode(F.sequence(F.lit(0).cast("long"), portions - 1)).alias("portion")
    )
    # With a fixed number, partitions that are small before the join but hold many pairs are not merged into one task.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return asked.repartition(tasks, "label_set", "portion").join(found, ["label_set", "portion"]).select("request_id", "run_id", "name")


def plan_submissions(requests: DataFrame, pods: DataFrame) -> DataFrame:
    """Per request: n_matches, action CREATE (0), ATTACH (1) or AMBIGUOUS (more), and pod_name for ATTACH.

    Each request is judged alone against the same pod snapshot. Pods are
    counted once per distinct label set, and each request takes the count of its own.
    """
    req = with_label_set(requests)
    keep = [c for c in ("fingerprint", "selector") if c in req.columns]
    found = pods_of_label_sets(req, pods).groupBy("label_set").agg(
        F.count("*").alias("_n"), F.min("name").alias("_name"), F.min("run_id").alias("_run_id")
    )
    n = F.coalesce("_n", F.lit(0).cast("long"))
    return req.select("request_id", *keep, "label_set").join(found, "label_set", "left").select(
        "request_id",
        *keep,
        n.alias("n_matches"),
        submission_action(n).alias("action"),
        F.when(n == 1, F.col("_name")).alias("pod_name"),
        F.when(n == 1, F.col("_run_id")).alias("attached_run_id"),
    )


def remaining_pods(pods: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pods whose run did not end FAILED or SUCCEEDED: those the client never deletes.

    Matched on run_id only, since names are reused across runs.
    """
    finished = outcomes.where(F.col("outcome").isin(*FINISHED_OUTCOMES)).select("run_id")
    return pods.join(finished, "run_id", "left_anti")
