"""Overdue starts: silent runs are noticed by the clock, and late readings update or withdraw alerts."""

import datetime as dt

from podtrail.schemas import POD_OBSERVATIONS
from podtrail.sources.tables import read_table
from podtrail.streaming import overdue

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def reading(obs_id, run_id, seconds, phase, wait=0):
    at = T0 + dt.timedelta(seconds=seconds)
    return obs_id, run_id, T0 + dt.timedelta(seconds=wait), at, at, "ns", "app", phase, None, None


def test_alerts_follow_the_clock_across_restarts(spark, tmp_path):
    landing, alerts = str(tmp_path / "landing"), str(tmp_path / "alerts")
    batches = [
        # Run 1 is silent after its first reading; the clock stands exactly at its deadline.
        [reading(1, 1, 10, "Pending"), reading(2, 2, 300, "Pending", wait=250)],
        # Another run moves the clock past it; a settled run needs no alert.
        [reading(3, 3, 301, "Running", wait=200), reading(3, 3, 301, "Running", wait=200)],
        # Run 1 settled too late, run 2 in time.
        [reading(4, 1, 400, None), reading(5, 2, 550, "Running", wait=250)],
        # A late reading shows that run 1 had settled in time after all; run 4 is overdue at once.
        [reading(6, 1, 300, "Failed"), reading(7, 4, 20, "Pending", wait=0)],
        [],
    ]
    for rows in batches:
        spark.createDataFrame(rows, POD_OBSERVATIONS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(POD_OBSERVATIONS).parquet(landing)
        query = overdue.start_overdue_alerts(stream, alerts, str(tmp_path / "state"), str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()
    log = read_table(spark, alerts, "parquet", overdue.ALERTS).orderBy("batch_id", "run_id").collect()
    assert [(r["batch_id"], r["run_id"], r["change"]) for r in log] == [(1, 1, "RAISED"), (2, 1, "UPDATED"), (3, 1, "WITHDRAWN"), (3, 4, "RAISED")]
    assert [(r["run_id"], r["settled_at"]) for r in overdue.overdue_runs(spark, alerts).collect()] == [(4, None)]
