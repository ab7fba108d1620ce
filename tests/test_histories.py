"""Interval matches, state histories, shared outcome tables and daily summaries on hand-written rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from podtrail.functions.causes import message_template
from podtrail.operators import history, intervals, replay, trends, usage
from podtrail.operators.outcomes import run_outcomes
from podtrail.operators.runs import startup_latency
from podtrail.operators.selectors import pods_by_selector
from podtrail.plans import outcome_table
from podtrail.schemas import POD_LIFETIMES, POD_OBSERVATIONS, RUN_REQUESTS
from podtrail.sources.tables import load

from helpers import spark_rows

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def reading(obs_id, run_id, seconds, phase, statuses=None, wait=0, namespace="ns", ingested=None):
    return obs_id, run_id, at(wait), at(seconds), at(seconds if ingested is None else ingested), namespace, "app", phase, statuses, None


def ended(code, message=None, reason="Error"):
    return [("spark-driver", 0, (None, (code, reason, message)))]


def waiting(reason, message=None):
    return [("spark-driver", 0, ((reason, message), None))]


def test_holding_equals_brute_force(spark):
    pick = random.Random(4)
    # One long interval and one common key among many short ones, with equal times and empty intervals.
    spans = [(pick.choice("aab"), i, s, s + pick.choice([-5, 0, 1, 30, 90_000])) for i in range(300) for s in [pick.randrange(200_000)]]
    spans.append(("a", 2**62, -1_000_000, 1_000_000))
    points = [(pick.choice("abc"), i, pick.choice(spans)[pick.choice([2, 3])]) for i in range(200)]
    df = spark.createDataFrame([(k, i, at(s), at(e)) for k, i, s, e in spans], "key string, id long, start timestamp, end timestamp")
    asked = spark.createDataFrame([(k, i, at(t)) for k, i, t in points], "key string, id long, at timestamp")
    found = {r["id"]: (r["n"], r["only"]) for r in intervals.holding(asked, df, "key", bucket_s=3600.0).collect()}
    for key, i, t in points:
        open_ = [n for k, n, s, e in spans if k == key and s <= t < e]
        assert found[i] == (len(open_), open_[0] if len(open_) == 1 else None)


def test_replay_sees_only_pods_of_the_moment(spark):
    labels = {"application_name": "app", "namespace": "ns", "spark-role": "driver"}
    request = [(i, at(t), "app", "ns", "img", "1", "1Gi", None, None) for i, t in enumerate((9, 10, 49, 50, 60, 99, 100))]
    requests = spark.createDataFrame(request, RUN_REQUESTS)
    from podtrail.operators.labels import with_fingerprint

    own = {**labels, "deterministic_pod_id": with_fingerprint(requests).first()["fingerprint"], "zone": "extra"}
    pods = spark.createDataFrame([
        (1, None, "ns", "app", own, None, None, at(10), at(45), at(50)),
        (2, None, "ns", "app", own, None, None, at(50), at(100), None),
        (3, None, "ns", "app", own, None, None, at(60), at(61), at(61)),
        (4, None, "other", "app", own, None, None, at(0), at(900), None),
        (5, None, "ns", "app", {**own, "spark-role": "executor"}, None, None, at(0), at(900), None),
    ], POD_LIFETIMES)
    obs = spark.createDataFrame([
        reading(1, 1, 20, "Running"), reading(2, 1, 49, "Succeeded"), reading(3, 2, 99, None), reading(4, 2, 98, "Failed"), reading(4, 2, 98, "Failed"),
    ], POD_OBSERVATIONS)
    got = {r["request_id"]: tuple(r)[1:] for r in replay.submission_replay(requests, pods, obs).collect()}
    assert got == {
        0: (0, "CREATE", None, None, None), 1: (1, "ATTACH", 1, None, False), 2: (1, "ATTACH", 1, "Succeeded", True),
        3: (1, "ATTACH", 2, None, False), 4: (2, "AMBIGUOUS", None, None, None), 5: (1, "ATTACH", 2, None, True), 6: (0, "CREATE", None, None, None),
    }


def test_history_joins_stretches_across_buckets(spark):
    none, empty = None, []
    states = [("Pending", none), ("Pending", none), ("Pending", empty), (None, empty), (None, empty), ("Pending", none), ("Pending", waiting("x")), ("Pending", waiting("x "))]
    rows = [reading(i, 7, 100 * i, phase, statuses) for i, (phase, statuses) in enumerate(states)]
    obs = spark.createDataFrame(rows + rows[2:4] + [reading(99, 8, 0, None)], POD_OBSERVATIONS)
    for width in (50.0, 250.0, 3600.0):
        got = [(r["stretch"], r["valid_from"], r["valid_to"], r["last_seen_at"], r["readings"]) for r in history.state_history(obs, width).where("run_id = 7").orderBy("stretch").collect()]
        starts, ends = [0, 2, 3, 5, 6, 7], [1, 2, 4, 5, 6, 7]
        times = [at(100 * s).replace(tzinfo=None) for s in starts]
        assert got == [(k + 1, times[k], times[k + 1] if k < 5 else None, at(100 * ends[k]).replace(tzinfo=None), ends[k] - starts[k] + 1) for k in range(6)]


def test_merge_rewrites_only_changed_buckets(spark, tmp_path):
    table = tmp_path / "outcomes"
    old = [reading(i, i, 200, "Pending") for i in range(40)]
    obs = spark.createDataFrame(old, POD_OBSERVATIONS)
    outcome_table.write_outcome_table(run_outcomes(obs, 180), str(table), buckets=8)
    before = {p: p.stat().st_mtime_ns for p in table.rglob("*.parquet")}
    new = spark.createDataFrame([reading(100, 3, 210, "Running"), reading(101, 77, 5, None)], POD_OBSERVATIONS)
    rewritten = outcome_table.merge_into_outcome_table(spark, str(table), obs.union(new), new)
    rows = {r["run_id"]: r["outcome"] for r in outcome_table.read_outcome_table(spark, str(table)).collect()}
    assert rows == {**{i: "START_TIMEOUT" for i in range(40)}, 3: "RUNNING", 77: "RUNNING"}
    after = {p: p.stat().st_mtime_ns for p in table.rglob("*.parquet")}
    assert 1 <= len(rewritten) <= 2
    assert {p for p in before if before[p] == after.get(p)} == {p for p in before if p.parent.name.removeprefix("bucket=") not in rewritten}
    for again in (new, new.limit(0)):
        assert outcome_table.merge_into_outcome_table(spark, str(table), obs.union(new), again) == []
    assert after == {p: p.stat().st_mtime_ns for p in table.rglob("*.parquet")}


def test_usage_is_split_at_midnight_and_inherits_the_team(spark):
    day = 86_400
    pods = spark.createDataFrame([
        (1, None, "ns", "d", {"team": "a"}, "500m", "1Gi", at(day - 3600), at(0), at(day + 7200)),
        (2, 1, "ns", "e", {}, "2", None, at(day), at(day + 3600), None),
        (3, 9, "ns", "f", {}, "1", "2Gi", at(0), at(3600), None),
        (4, None, "ns", "g", {"team": "a"}, "1", "1Gi", at(5), at(5), at(5)),
    ], POD_LIFETIMES)
    obs = spark.createDataFrame([reading(1, 1, day + 3600, "Succeeded"), reading(2, 3, 9000, "Failed")], POD_OBSERVATIONS)
    got = {(r["day"].day, r["team"]): tuple(r)[2:] for r in usage.usage_by_team(pods, obs).collect()}
    assert got == {(2, "a"): (1, 0.5, 1.0, 0), (3, "a"): (2, 2.5, 1.0, 1), (2, None): (1, 1.0, 2.0, 0)}
    peaks = {(r["day"].day, r["namespace"]): (r["peak_cores"], r["cores_at"]) for r in usage.capacity_peaks(pods, obs).collect()}
    assert peaks[3, None] == peaks[3, "ns"] == (2.5, at(day).replace(tzinfo=None))
    assert peaks[2, "ns"] == (1.0, at(0).replace(tzinfo=None))


@pytest.mark.parametrize("message, cause", [
    ('Traceback:\n File "a.py", line 3\nKeyError: 42', "KeyError: #"), ('　x "a1" and "b\t" 007\r\n\tat C\n \n', 'x "" and "" #'),
    ("", None), (" \n\t", None), (None, None), ("one\n two", "one"), ('open " 5', 'open " #'),
])
def test_message_template(spark, message, cause):
    row = spark.createDataFrame([(message,)], "m string").select(message_template(F.col("m")).alias("c")).first()
    assert row["c"] == cause


def test_pods_by_selector_equals_subset_test(spark):
    pick = random.Random(2)
    pods = [(i, None, pick.choice(["x", "y"]), f"p{i}", {"common": "1", **{k: pick.choice("12") for k in pick.sample("abcd", pick.randrange(4))}}, None, None, T0, T0, None) for i in range(120)]
    asked = [(pick.choice(["x", "y", "z"]), {k: pick.choice("12") for k in pick.sample(["common", "a", "b", "c", "none"], pick.randrange(1, 4))}) for _ in range(60)]
    df = spark.createDataFrame([*asked, *asked[:5], ("x", {}), ("x", None), ("x", {"a": None})], "namespace string, labels map<string,string>")
    got = sorted(tuple(r) for r in pods_by_selector(df, spark.createDataFrame(pods, POD_LIFETIMES)).collect())
    want = {(ns, ",".join(f"{k}={v}" for k, v in sorted(labels.items())), p[0], p[3]) for ns, labels in asked for p in pods
            if p[2] == ns and all(p[4].get(k) == v for k, v in labels.items())}
    assert got == sorted(want) and want


@pytest.mark.parametrize("days", [1, 7, 40])
def test_stored_sketches_answer_any_period(spark, sf001, days):
    """Every percentile is a value of the period whose rank is off by one in a hundred at most."""
    obs = load(spark, sf001, "pod_observations")
    sketches = trends.daily_startup_sketches(obs)
    waits = obs.groupBy("run_id").agg(F.to_date(F.min("wait_started_at")).alias("day"))
    values = startup_latency(obs).join(waits, "run_id").toPandas()
    rows = trends.startup_trend(sketches, days).collect()
    assert len(rows) == len(values[["day", "namespace"]].drop_duplicates())
    for r in rows:
        same = values.namespace.isna() if r["namespace"] is None else values.namespace == r["namespace"]
        period = np.sort(values[same & (values.day <= r["day"]) & (values.day > r["day"] - dt.timedelta(days=days))].startup_s)
        assert r["n"] == len(period)
        for name, q in trends.QUANTILES.items():
            low, high = np.searchsorted(period, r[name], "left") + 1, np.searchsorted(period, r[name], "right")
            assert low <= high and low - max(1, 0.01 * r["n"]) <= q * r["n"] <= high + max(1, 0.01 * r["n"])
    whole = trends.startup_in_period(sketches, "2026-01-01", "2026-12-31")
    assert spark_rows(whole.select("namespace", "n")) == spark_rows(startup_latency(obs).groupBy("namespace").agg(F.count("*").alias("n")))
