"""Phase patterns against a regular expression over each run's whole history."""

import random
import re
from datetime import datetime, timedelta

import pytest

from podtrail.operators.patterns import phase_interruptions

LETTERS = {"R": "Running", "P": "Pending", "U": "Unknown", "F": "Failed", "n": None}
START = datetime(2026, 3, 2)


@pytest.mark.parametrize("opening, closing, barred, pattern", [
    ("Running", "Running", ["Failed"], "R([^RF]+)(?=R)"),
    ("Pending", "Running", [], "P([^PR]+)(?=R)"),
])
def test_matches_equal_a_regular_expression(spark, opening, closing, barred, pattern):
    rng = random.Random(4)
    runs = {1: "RPnRUR", 2: "RUFR", 3: "", 4: "RR", **{k: "".join(rng.choices("RPUFn", weights=[4, 3, 1, 1, 1], k=60)) for k in range(5, 15)}}
    at = {run: [START + timedelta(seconds=7 * (k // 2)) for k in range(len(phases))] for run, phases in runs.items()}
    rows = [(run, k, at[run][k], LETTERS[p]) for run, phases in runs.items() for k, p in enumerate(phases)]
    rows += rng.sample(rows, 40)  # Copies of readings.
    rng.shuffle(rows)
    obs = spark.createDataFrame(rows, "run_id long, obs_id long, observed_at timestamp, phase string")
    expected = {(run, n, at[run][m.start(1)], at[run][m.end(1)], m.end(1) - m.start(1))
                for run, phases in runs.items() for n, m in enumerate(re.finditer(pattern, phases), 1)}
    got = phase_interruptions(obs, opening, closing, barred, bucket_s=30).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
