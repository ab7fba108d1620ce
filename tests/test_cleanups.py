"""Missed cleanups: calls with and without a run id, late rows on either side, and a clock that both streams move."""

import datetime as dt

from podtrail.schemas import POD_DELETIONS, POD_OBSERVATIONS
from podtrail.sources.tables import read_table
from podtrail.streaming import cleanups

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def reading(obs_id, run_id, seconds, phase, name="app"):
    return obs_id, run_id, at(0), at(seconds), at(seconds), "ns", name, phase, None, None


def call(call_id, run_id, seconds, status=200, name="app"):
    return call_id, run_id, "ns", name, at(seconds), status, None


def test_alerts_follow_both_streams_across_restarts(spark, tmp_path):
    landed, called, alerts = (str(tmp_path / name) for name in ("readings", "calls", "alerts"))
    batches = [
        # Run 1 ends at 100 and run 2 at 50; the failed call for run 1 only moves the clock, up to run 1's deadline.
        ([reading(1, 1, 100, "Succeeded"), reading(2, 2, 50, "Failed", "other"), reading(3, 3, 60, "Running")], [call(1, 1, 700, 500)]),
        # A failed call without a run moves the clock past it. Run 2 was cleaned by name at its very deadline.
        ([], [call(2, None, 650, 404, "other"), call(3, None, 701, 503)]),
        # Run 1 is cleaned too late. Run 4 ended long ago and nobody cleaned it.
        ([reading(4, 4, 10, "Succeeded", None), reading(4, 4, 10, "Succeeded", None)], [call(4, 1, 702)]),
        # A late call by name shows that run 1 was cleaned in time; a late reading moves run 2's end to before its window.
        ([reading(5, 2, 49, "Failed", "other")], [call(5, None, 100)]),
        ([], []),
        # Run 5 shares the name of run 1 and arrives after the call that cleaned both.
        ([reading(6, 5, 90, "Succeeded")], []),
    ]
    for readings, calls in batches:
        # A side without rows lands no file, so a batch can come from one stream alone.
        for rows, schema, folder in ((readings, POD_OBSERVATIONS, landed), (calls, POD_DELETIONS, called)):
            if rows or not (readings or calls):
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        streams = (spark.readStream.schema(schema).parquet(folder) for schema, folder in ((POD_OBSERVATIONS, landed), (POD_DELETIONS, called)))
        query = cleanups.start_missed_cleanup_alerts(*streams, alerts, str(tmp_path / "state"), str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()
    log = read_table(spark, alerts, "parquet", cleanups.ALERTS).orderBy("batch_id", "run_id").collect()
    assert [(r["batch_id"], r["run_id"], r["change"]) for r in log] == [
        (0, 2, "RAISED"), (1, 1, "RAISED"), (1, 2, "WITHDRAWN"), (2, 1, "UPDATED"), (2, 4, "RAISED"), (3, 1, "WITHDRAWN"), (3, 2, "RAISED"),
    ]
    left = {r["run_id"]: (r["outcome"], r["deadline"], r["cleaned_at"]) for r in cleanups.missed_cleanups(spark, alerts).collect()}
    assert set(left) == {2, 4} and left[4] == ("SUCCEEDED", left[4][1], None) and left[2][0] == "FAILED"
