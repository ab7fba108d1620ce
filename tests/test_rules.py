"""Hand-written cases for the label, diagnostic and outcome rules."""

import datetime as dt
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podtrail.functions.naming import is_valid_name
from podtrail.functions.quantities import parse_quantity
from podtrail.operators.diagnostics import with_exit_failures, with_fatal_waiting
from podtrail.operators.labels import with_fingerprint, with_run_labels, with_selector
from podtrail.operators.outcomes import completion_verdicts, run_facts, run_outcomes, startup_verdicts
from podtrail.operators.reconcile import match_pods, plan_submissions
from podtrail.schemas import LABELS, POD_OBSERVATIONS, PODS, RUN_REQUESTS

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _labels_frame(spark, label_maps):
    rows = [(i, m) for i, m in enumerate(label_maps)]
    return spark.createDataFrame(rows, "request_id long, labels map<string,string>")


FINGERPRINTS = [
    ({"application_name": "spark-app", "namespace": "analytics", "spark-role": "driver"}, "e4b56e8c"),
    ({"application_name": "spark-app", "namespace": "analytics", "spark-role": "driver", "team": "data"}, "8747fea9"),
    ({"a": "b-c"}, "d0333997"),
    ({"a-b": "c"}, "d0333997"),
    ({"a-b": "2", "a": "1", "Z": "0"}, "0b5fa574"),
    ({"é": "ü", "z": "1"}, "6735b33e"),
    ({}, "4ebd0208"),
]


def test_fingerprint_vectors(spark):
    df = with_fingerprint(_labels_frame(spark, [m for m, _ in FINGERPRINTS]))
    got = {r.request_id: r.fingerprint for r in df.collect()}
    assert [got[i] for i in range(len(FINGERPRINTS))] == [fp for _, fp in FINGERPRINTS]


def _uuid5_prefix(labels):
    text = "".join(f"{k}-{v}" for k, v in sorted(labels.items()))
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, text))[:8]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dictionaries(st.text(min_size=1, max_size=6), st.text(max_size=6), max_size=5), min_size=1, max_size=8))
def test_fingerprint_equals_uuid5(spark, maps):
    df = with_fingerprint(_labels_frame(spark, maps))
    got = {r.request_id: (r.fingerprint, r.labels) for r in df.collect()}
    for i, m in enumerate(maps):
        fp, labels = got[i]
        assert fp == _uuid5_prefix(m)
        assert labels == {**{k: v for k, v in m.items() if k != "deterministic_pod_id"}, "deterministic_pod_id": fp}


def test_selector_sorts_keys_not_pairs(spark):
    df = with_selector(_labels_frame(spark, [{"a-b": "2", "a": "1", "Z": "0"}]))
    sel = df.first().selector
    assert sel.startswith("Z=0,a=1,a-b=2,")


def _request(spark, rows):
    full = [
        (rid, T0, app, ns, "img", "1", "1Gi", None, labels) for rid, app, ns, labels in rows
    ]
    return spark.createDataFrame(full, RUN_REQUESTS)


def test_run_labels_user_wins_and_null_is_empty(spark):
    df = with_run_labels(_request(spark, [(1, "app", "ns", {"team": "data", "spark-role": "batch"}), (2, "app", " ns", None)]))
    got = {r.request_id: r.labels for r in df.collect()}
    assert got[1] == {"application_name": "app", "namespace": "ns", "spark-role": "batch", "team": "data"}
    assert got[2] == {"application_name": "app", "namespace": " ns", "spark-role": "driver"}


def test_match_needs_namespace_id_and_every_label(spark):
    req = with_fingerprint(_request(spark, [(1, "app", "ns", {"team": "data"}), (2, "other", "ns", None)]))
    lab = {r.request_id: r.labels for r in req.collect()}
    pods = spark.createDataFrame(
        [
            (10, "ns", "app", {**lab[1], "zone": "a"}, T0),  # extra label: matches
            (11, "ns", "app-copy", lab[1], T0),  # copy: matches
            (12, "ns", "app", {**lab[1], "team": "other"}, T0),  # same id, other label value
            (13, "other", "app", lab[1], T0),  # other namespace
            (14, "ns", "app", {k: v for k, v in lab[1].items() if k != "deterministic_pod_id"}, T0),
        ],
        PODS,
    )
    pairs = sorted((r.request_id, r.run_id) for r in match_pods(req, pods).collect())
    assert pairs == [(1, 10), (1, 11)]
    plan = {r.request_id: (r.n_matches, r.action, r.pod_name) for r in plan_submissions(req, pods).collect()}
    assert plan == {1: (2, "AMBIGUOUS", None), 2: (0, "CREATE", None)}


def test_pairs_of_one_label_set_are_spread_over_tasks(spark):
    n = 5000
    req = with_fingerprint(_request(spark, [(i, "app", "ns", None) for i in range(n)]))
    labels = req.first().labels
    pods = spark.createDataFrame([(i, "ns", f"app-{i}", labels, T0) for i in range(3)], PODS)
    pairs = match_pods(req, pods).withColumn("task", F.spark_partition_id())
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = pairs.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert sorted((r.request_id, r.run_id) for r in found) == [(i, j) for i in range(n) for j in range(3)]
    assert len({r.task for r in found}) > 1


def _status(name, waiting=None, terminated=None, restarts=0):
    return (name, restarts, (waiting, terminated))


def _obs(spark, rows):
    """rows: (obs_id, run_id, seconds after wait start, phase, regular, init)."""
    full = [
        (oid, rid, T0, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), "ns", "app", phase, reg, init)
        for oid, rid, s, phase, reg, init in rows
    ]
    return spark.createDataFrame(full, POD_OBSERVATIONS)


def test_fatal_detail_order_strip_and_nulls(spark):
    obs = _obs(
        spark,
        [
            (1, 1, 0, "Pending", [_status("z", ("ErrImagePull", None))], [_status("a", ("CrashLoopBackOff", None))]),
            (2, 1, 1, "Pending", None, [_status("i", ("ImagePullBackOff", "　 back off\n"))]),
            (3, 1, 2, "Pending", [_status("c", ("ContainerCreating", None)), None, (None, None, None)], None),
            (4, 1, 3, "Pending", [(None, 0, (("InvalidImageName", "x"), None))], None),
        ],
    )
    got = {r.obs_id: r.fatal_detail for r in with_fatal_waiting(obs).collect()}
    assert got[1] == "z reason=ErrImagePull message=; a reason=CrashLoopBackOff message="
    assert got[2] == "i reason=ImagePullBackOff message=back off"
    assert got[3] is None
    assert got[4] == "<unknown> reason=InvalidImageName message=x"


def test_exit_failures(spark):
    obs = _obs(
        spark,
        [
            (1, 1, 0, "Failed", [_status("d", terminated=(137, "OOMKilled", "\n oom\t"))], None),
            (2, 1, 0, "Succeeded", [_status("d", terminated=(-1, None, None))], None),
            (3, 1, 0, "Succeeded", [_status("d", terminated=(None, None, None))], None),
            (4, 1, 0, "Succeeded", [_status("d", terminated=(0, None, None))], [_status("i", terminated=(1, None, None))]),
            (5, 1, 0, "Failed", None, None),
            (6, 1, 0, None, None, None),
        ],
    )
    got = {r.obs_id: (r.failed, r.exit_detail) for r in with_exit_failures(obs).collect()}
    assert got[1] == (True, "d=exit_code:137 reason:OOMKilled message:oom")
    assert got[2] == (True, "d=exit_code:-1 reason: message:")
    assert got[3] == (False, None)
    assert got[4] == (False, None)
    assert got[5] == (True, "")
    assert got[6] == (False, None)


CRASH = [_status("spark-driver", ("CrashLoopBackOff", None))]
PULL = [_status("spark-driver", ("ErrImagePull", None))]
HISTORIES = [
    ([(0, "Pending", None), (2, "Running", None), (10, "Succeeded", None)], "SUCCEEDED"),
    ([(300, "Pending", None)], "PENDING"),
    ([(300.5, "Pending", None), (400, "Succeeded", None)], "START_TIMEOUT"),
    ([(300, "Pending", None), (400, "Running", None)], "RUNNING"),
    ([(400, "Pending", PULL)], "START_FATAL"),
    ([(0, "Running", CRASH)], "START_FATAL"),
    ([(0, "Running", None), (2, "Running", CRASH)], "RUNNING"),
    ([(0, None, None)], "RUNNING"),
    ([(0, "Failed", None), (2, "Succeeded", None)], "FAILED"),
    ([(0, "Unknown", None)], "RUNNING"),
]


def _histories(spark, histories, copies=1):
    rows = []
    oid = 0
    for run_id, (hist, _) in enumerate(histories):
        for s, phase, reg in hist:
            oid += 1
            rows.extend([(oid, run_id, s, phase, reg, None)] * copies)
    return _obs(spark, list(reversed(rows)))


@pytest.mark.parametrize("copies", [1, 3])
def test_history_outcomes(spark, copies):
    got = {r.run_id: r.outcome for r in run_outcomes(_histories(spark, HISTORIES, copies)).collect()}
    assert [got[i] for i in range(len(HISTORIES))] == [o for _, o in HISTORIES]


def test_startup_and_completion_details(spark):
    obs = _histories(spark, HISTORIES)
    start = {r.run_id: r for r in startup_verdicts(obs).collect()}
    assert start[3].verdict == "STARTED" and start[3].decided_at == T0 + dt.timedelta(seconds=400)
    assert start[4].detail == "spark-driver reason=ErrImagePull message="
    assert start[1].decided_at is None and start[1].verdict == "PENDING"
    done = {r.run_id: r for r in completion_verdicts(obs).collect()}
    assert done[8].phase == "Failed" and done[8].failed and done[8].detail == ""
    assert 1 not in done and 2 in done


def test_pod_name_rules(spark):
    names = ["etl", "a-b", "-ab", "ab-", "Ab", "a_b", "a" * 63, "a" * 64, "", "ab\n", " ab"]
    df = spark.createDataFrame([(n,) for n in names], "n string").select("n", is_valid_name("n").alias("ok"))
    got = {r.n: r.ok for r in df.collect()}
    assert [got[n] for n in names] == [True, True, False, False, False, False, True, False, False, False, False]


def test_quantities(spark):
    amounts = ["500m", "2", "0.5", "4Gi", "512M", "2g", " 2", "1Ki", "", "m", "1.5k"]
    df = spark.createDataFrame([(a,) for a in amounts], "a string").select("a", parse_quantity("a").alias("v"))
    got = {r.a: r.v for r in df.collect()}
    assert got["500m"] == pytest.approx(0.5)
    assert got["2"] == 2.0 and got[" 2"] == 2.0 and got["0.5"] == 0.5
    assert got["4Gi"] == 4 * 1024**3 and got["512M"] == 512e6 and got["1Ki"] == 1024 and got["1.5k"] == 1500
    assert got["2g"] is None and got[""] is None and got["m"] is None


def test_fingerprint_collisions_and_label_reports(spark):
    from podtrail.operators.requests import fingerprint_collisions, namespace_label_overrides, user_label_key_usage

    req = _request(
        spark,
        [
            (1, "app", "ns", {"a": "b-c"}),
            (2, "app", "ns", {"a-b": "c"}),
            (3, "app", "ns", {"a": "b-c"}),
            (4, "app", "ns", {"namespace": "other", "spark-role": "batch"}),
            (5, "app", "ns", {"namespace": "ns"}),
            (6, "app", "ns", {}),
        ],
    )
    col = fingerprint_collisions(req).collect()
    assert [(r.label_sets, r.requests) for r in col] == [(2, 3)]
    over = {r.request_id: (r.keys, r.namespace_differs) for r in namespace_label_overrides(req).collect()}
    assert over == {4: (["namespace", "spark-role"], True), 5: (["namespace"], False)}
    usage = {r.key: (r.requests, r.distinct_values) for r in user_label_key_usage(req).collect()}
    assert usage["a"] == (2, 1) and usage["namespace"] == (2, 2)


def test_executor_reports(spark):
    from podtrail.operators.pods import executors_per_application, orphan_executor_pods

    pods = spark.createDataFrame(
        [
            (1, "ns", "d", {"spark-role": "driver", "application_name": "x"}, T0),
            (2, "ns", "e1", {"spark-role": "executor", "application_name": "x"}, T0),
            (3, "ns", "e2", {"spark-role": "executor", "application_name": "y"}, T0),
            (4, "ns", "e3", {"spark-role": "executor"}, T0),
            (5, "other", "e4", {"spark-role": "executor", "application_name": "x"}, T0),
        ],
        PODS,
    )
    per_app = {(r.namespace, r.application_name): (r.executors, r.has_driver) for r in executors_per_application(pods).collect()}
    assert per_app == {("ns", "x"): (1, True), ("ns", "y"): (1, False), ("ns", None): (1, False), ("other", "x"): (1, False)}
    assert sorted(r.run_id for r in orphan_executor_pods(pods).collect()) == [3, 4, 5]


def test_run_facts_take_the_earliest_reading_by_time_and_id(spark):
    """Readings at one instant are told apart by their ids, whatever their sign and size."""
    ids = [-(2**63), -7, 0, 7, 2**63 - 1]
    phases = ["Failed", "Succeeded", "Running", None, "Pending"]
    rows = [
        (run, T0, T0 + dt.timedelta(microseconds=i // 3), ids[i], f"app-{i}" if i != run else None, phases[(i + run) % 5])
        for run in range(5) for i in range(5)
    ]
    read = spark.createDataFrame(rows, "run_id long, wait_started_at timestamp, observed_at timestamp, obs_id long, name string, phase string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in POD_OBSERVATIONS.fields if f.name not in read.columns]
    obs = read.select("*", *missing)
    facts = {r.run_id: r for r in run_facts(obs).collect()}
    assert {k: (r.outcome, r.decided_at) for k, r in facts.items()} == {r.run_id: (r.outcome, r.decided_at) for r in run_outcomes(obs).collect()}
    for run in range(5):
        assert facts[run].name == ("app-1" if run == 0 else "app-0")
        assert facts[run].started_obs_id == next(ids[i] for i in range(5) if phases[(i + run) % 5] != "Pending")
        assert facts[run].completed_obs_id == next(ids[i] for i in range(5) if phases[(i + run) % 5] in ("Failed", "Succeeded"))
