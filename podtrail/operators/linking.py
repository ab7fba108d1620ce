"""Linking submissions to the runs they started, and the whole submit-and-wait chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.functions.quantities import parse_quantity
from podtrail.functions.time import seconds_between
from podtrail.operators.components import connected_components
from podtrail.operators.deletions import DELETED, cleanup_status
from podtrail.operators.ordered import running, time_bucket
from podtrail.operators.outcomes import run_facts
from podtrail.operators.reconcile import plan_submissions, pods_of_label_sets, with_label_set
from podtrail.workspace import materialized
from podtrail.schemas import ATTACH, CREATE, FAILED, FAILURE_OUTCOMES, FINISHED_OUTCOMES, START_FATAL, SUCCEEDED

# Width of the time buckets for scanning an application's submissions and runs together.
LINK_BUCKET_S = 6 * 3600.0


def run_request_asof(runs: DataFrame, requests: DataFrame, bucket_s: float = LINK_BUCKET_S) -> DataFrame:
    """Per run: the latest request for the same namespace and name submitted at or before its wait start.

    ``runs`` holds run_id, namespace, name and wait_started_at. Ties on
    submitted_at go to the larger request_id. An as-of join written as one
    ordered scan over submissions and runs merged per application.
    """
    runs = materialized(runs.select("run_id", "namespace", "name", "wait_started_at"))
    req = requests.select(
        "namespace",
        F.col("application_name").alias("name"),
        F.col("submitted_at").alias("t"),
        F.lit(0).alias("kind"),
        F.col("request_id").alias("id"),
        F.struct("submitted_at", "request_id").alias("_r"),
    )
    named = runs.where(F.col("namespace").isNotNull() & F.col("name").isNotNull())
    probe = named.select(
        "namespace", "name", F.col("wait_started_at").alias("t"), F.lit(1).alias("kind"), F.col("run_id").alias("id"),
        F.lit(None).cast(req.schema["_r"].dataType).alias("_r"),
    )
    merged = running(
        req.unionByName(probe), ["namespace", "name"], [F.col("t"), F.col("kind"), F.col("id")],
        time_bucket("t", bucket_s), F.col("_r"), "max", "upto", "_last",
    ).where(F.col("kind") == 1)
    found = merged.select(
        F.col("id").alias("run_id"),
        F.col("_last")["request_id"].alias("request_id"),
        F.col("_last")["submitted_at"].alias("submitted_at"),
        seconds_between(F.col("t"), F.col("_last")["submitted_at"]).alias("lag_s"),
    )
    return runs.select("run_id").join(found, "run_id", "left")


def memory_shortfalls(obs: DataFrame, requests: DataFrame) -> DataFrame:
    """Applications whose driver ran out of memory, and the smallest larger request with which a run of theirs succeeded.

    A failed run was out of memory if a container of its deciding reading exited with 137 or as OOMKilled.
    Each run counts for the application and memory of the submission that started it.
    """
    killed = F.exists(
        F.coalesce("container_statuses", F.array()),
        lambda s: F.coalesce(s["state"]["terminated"]["exit_code"] == 137, F.lit(False))
        | F.coalesce(s["state"]["terminated"]["reason"] == "OOMKilled", F.lit(False)),
    )
    facts = run_facts(obs, described=(F.lit(False), killed))
    facts = materialized(facts.select(
        "run_id", "namespace", "name", "wait_started_at", "outcome", ((F.col("outcome") == FAILED) & F.col("detail")).alias("killed")
    ))
    asked = requests.select("request_id", "namespace", "application_name", parse_quantity("memory_request").alias("memory"))
    linked = run_request_asof(facts, requests).select("run_id", "request_id").join(asked, "request_id")
    application = ["namespace", "application_name"]
    by_size = materialized(linked.join(facts.select("run_id", "outcome", "killed"), "run_id").groupBy(*application, "memory").agg(
        F.count("*").alias("runs"), F.count_if("killed").alias("oom_runs"), F.count_if(F.col("outcome") == SUCCEEDED).alias("succeeded")
    ))
    short = by_size.groupBy(*application).agg(
        F.sum("runs").alias("runs"), F.sum("oom_runs").alias("oom_runs"), F.max(F.when(F.col("oom_runs") > 0, F.col("memory"))).alias("highest_oom_bytes")
    ).where(F.col("oom_runs") > 0)
    worked = by_size.where("succeeded > 0").select(*application, "memory").join(short, application)
    enough = worked.where("memory > highest_oom_bytes").groupBy(*application).agg(F.min("memory").alias("enough_bytes"))
    return short.join(enough, application, "left")


def images_by_outcome(outcomes_with_request: DataFrame, requests: DataFrame) -> DataFrame:
    """Per container image: runs started from it, start failures, failures and failure rate."""
    linked = outcomes_with_request.where(F.col("request_id").isNotNull()).join(
        requests.select("request_id", "image"), "request_id"
    )
    return (
        linked.groupBy("image")
        .agg(
            F.count("*").alias("runs"),
            F.count(F.when(F.col("outcome") == F.lit(START_FATAL), 1)).alias("start_fatal"),
            F.count(F.when(F.col("outcome").isin(*FAILURE_OUTCOMES), 1)).alias("failures"),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("runs"))
    )


def attached_run_outcomes(requests: DataFrame, pods: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per request that attaches to an existing pod: that pod's run and its outcome."""
    plan = plan_submissions(requests, pods).where(F.col("action") == F.lit(ATTACH))
    return plan.select("request_id", F.col("attached_run_id").alias("run_id")).join(
        outcomes.select("run_id", "outcome"), "run_id", "left"
    ).select("request_id", "run_id", "outcome")


def submission_outcomes(
    requests: DataFrame, pods: DataFrame, outcomes: DataFrame, request_links: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Per request: action, the run it led to, how that run ended and whether its pod was cleaned up.

    ``request_links`` is :func:`run_request_asof` output; a CREATE leads to the
    smallest run linked to the request, an ATTACH to the matched pod's run.
    """
    plan = plan_submissions(requests, pods)
    created = request_links.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.min("run_id").alias("_created_run")
    )
    run_id = (
        F.when(F.col("action") == F.lit(ATTACH), F.col("attached_run_id"))
        .when(F.col("action") == F.lit(CREATE), F.col("_created_run"))
    )
    chain = plan.join(created, "request_id", "left").select("request_id", "action", run_id.alias("run_id"))
    audit = cleanup_status(outcomes, deletions).select("run_id", F.col("cleanup"))
    result = chain.join(outcomes.select("run_id", "outcome"), "run_id", "left").join(audit, "run_id", "left")
    cleaned = F.when(F.col("run_id").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("outcome").isin(*FINISHED_OUTCOMES) & (F.col("cleanup") == F.lit(DELETED)), F.lit(False))
    )
    return result.select("request_id", "action", "run_id", "outcome", cleaned.alias("cleaned_up"))


def ambiguity_clusters(requests: DataFrame, pods: DataFrame) -> DataFrame:
    """Connected components of the request-pod match graph, labelled by their smallest request_id.

    Requests with equal labels match the same pods, so each label set is one
    node, named by its smallest request, and the graph has no request-pod pairs.
    """

    def node(kind: int, id: str) -> Column:
        # Requests sort before pods, so the smallest node of a component is a request.
        return F.struct(F.lit(kind).alias("kind"), F.col(id).alias("id"))

    req = materialized(with_label_set(requests).select("request_id", "namespace", "fingerprint", "labels", "label_set"))
    sets = req.groupBy("label_set").agg(F.min("request_id").alias("first_request"), F.count("*").alias("asked"))
    edges = pods_of_label_sets(req, pods).join(sets, "label_set").select(node(0, "first_request").alias("a"), node(1, "run_id").alias("b"))
    members = connected_components(edges).select("node", F.col("component.id").alias("cluster"))
    asked = members.where("node.kind = 0").join(sets, F.col("node.id") == F.col("first_request")).select("label_set", "cluster", "asked")
    found = members.where("node.kind = 1").groupBy("cluster").agg(F.count("*").alias("pods"))
    sizes = asked.groupBy("cluster").agg(F.sum("asked").alias("requests")).join(found, "cluster")
    clusters = asked.select("label_set", "cluster").join(sizes, "cluster")
    return req.select("request_id", "label_set").join(clusters, "label_set").select("request_id", "cluster", "requests", "pods")
