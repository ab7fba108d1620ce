"""Jobs that write tables: round trips, compaction, merges, ingestion and matching against brute force."""

import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

import podtrail.operators as ops_pkg
from podtrail.operators.outcomes import run_outcomes
from podtrail.operators.readings import distinct_readings
from podtrail.plans import catalog
from podtrail.schemas import POD_DELETIONS
from podtrail.sources.tables import load, read_table, write_table

from helpers import spark_rows


def test_table_round_trip_all_formats(spark, sf001):
    rows = {r.format: (r.rows, r.same) for r in catalog.table_round_trip(spark, sf001).collect()}
    n = load(spark, sf001, "pod_deletions").count()
    assert rows == {f: (n, True) for f in ("parquet", "orc", "json", "csv")}


def test_read_table_with_and_without_schema(spark, sf001):
    declared = catalog.read_table(spark, sf001)
    own = read_table(spark, f"{sf001}/pod_deletions.parquet", "parquet")
    assert declared.schema == POD_DELETIONS
    assert spark_rows(declared) == spark_rows(own.select(*declared.columns))


def test_compact_keeps_one_row_per_reading(spark, sf001):
    got = catalog.compact_observations(spark, sf001)
    obs = load(spark, sf001, "pod_observations")
    assert spark_rows(got) == spark_rows(distinct_readings(obs, *obs.columns).select(*got.columns))


def test_upsert_equals_full_recompute(spark, sf001):
    got = catalog.outcomes_upsert(spark, sf001)
    assert spark_rows(got) == spark_rows(run_outcomes(load(spark, sf001, "pod_observations")).select(*got.columns))


def test_run_outcomes_job_rerun_is_stable(spark, sf001):
    a, b = catalog.run_outcomes_job(spark, sf001), catalog.run_outcomes_job(spark, sf001)
    assert spark_rows(a) == spark_rows(b)
    assert a.count() == load(spark, sf001, "pod_observations").select("run_id").distinct().count()


def _brute_parse(payload):
    if payload is None or payload.strip() == "":
        return None
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("runId"), int) or isinstance(doc.get("runId"), bool):
        return None
    for k in ("waitStartedAt", "observedAt"):
        if not isinstance(doc.get(k), (str, int, float)):
            return None
    return doc


def test_ingest_matches_brute_force(spark, sf001):
    raw = load(spark, sf001, "pod_records_raw").collect()
    valid = {}
    for r in raw:
        doc = _brute_parse(r.payload)
        if doc is not None:
            valid.setdefault(r.payload, []).append(r.record_id)
    got = catalog.ingest_pod_records(spark, sf001)
    ids = Counter(r.obs_id for r in got.collect())
    # Unreadable time text is quarantined by Spark but not by the brute-force check above.
    assert set(ids) <= {min(v) for v in valid.values()}
    assert len(ids) >= 0.99 * len(valid) and max(ids.values()) == 1


def _fp(labels):
    text = "".join(f"{k}-{v}" for k, v in sorted(labels.items()))
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, text))[:8]


def test_match_pods_matches_brute_force(spark, sf001):
    reqs = load(spark, sf001, "run_requests").collect()
    pods = load(spark, sf001, "pods").collect()
    want = set()
    by_ns = {}
    for p in pods:
        by_ns.setdefault(p.namespace, []).append(p)
    for q in reqs:
        labels = {"application_name": q.application_name, "namespace": q.namespace, "spark-role": "driver"}
        labels.update(q.user_labels or {})
        labels["deterministic_pod_id"] = _fp(labels)
        for p in by_ns.get(q.namespace, []):
            if all(p.labels.get(k) == v for k, v in labels.items()):
                want.add((q.request_id, p.run_id, p.name))
    got = {(r.request_id, r.run_id, r.name) for r in catalog.match_pods(spark, sf001).collect()}
    assert got == want
    plan = {r.request_id: r for r in catalog.plan_submissions(spark, sf001).collect()}
    counts = Counter(q for q, _, _ in want)
    assert all(plan[q.request_id].n_matches == counts.get(q.request_id, 0) for q in reqs)


def test_clusters_equal_union_find(spark, sf001):
    pairs = [(r.request_id, r.run_id) for r in catalog.match_pods(spark, sf001).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for q, p in pairs:
        a, b = find(("q", q)), find(("p", p))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {}
    for nodes in members.values():
        reqs = [n for k, n in nodes if k == "q"]
        pods = [n for k, n in nodes if k == "p"]
        for q in reqs:
            want[q] = (min(reqs), len(reqs), len(pods))
    got = {r.request_id: (r.cluster, r.requests, r.pods) for r in catalog.ambiguity_clusters(spark, sf001).collect()}
    assert got == want


def test_approx_distinct_applications_within_five_percent(spark, sf001):
    from podtrail.functions.time import utc_date

    obs = load(spark, sf001, "pod_observations")
    exact = {
        r.day: r.n
        for r in obs.where(F.col("namespace").isNotNull() & F.col("name").isNotNull())
        .groupBy(utc_date("observed_at").alias("day"))
        .agg(F.count_distinct("namespace", "name").alias("n"))
        .collect()
    }
    got = {r.day: r.apps for r in catalog.approx_distinct_applications(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
