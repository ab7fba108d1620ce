"""Materialized tables keep their rows and live under the session's checkpoint folder."""

import os

from podtrail.workspace import checkpoint_root, materialized, runs_on_one_machine

from helpers import spark_rows


def test_materialized_keeps_rows_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    before = {os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs}
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "run_id long, phase string")
    kept = materialized(df)
    assert spark_rows(kept) == spark_rows(df)
    after = {os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs}
    assert after - before, "the checkpoint files are written under the session's checkpoint folder"


def test_only_local_masters_may_use_a_folder_of_their_own():
    assert runs_on_one_machine("local") and runs_on_one_machine("local[8]")
    assert not any(map(runs_on_one_machine, ("yarn", "k8s://host:443", "spark://host:7077", "local-cluster[2,1,1024]")))
