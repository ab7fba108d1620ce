"""Per-reading diagnostics: terminal phases, fatal waiting reasons and failed exits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podtrail.functions.statuses import exit_detail, exit_failed, fatal_detail
from podtrail.schemas import TERMINAL_PHASES


def terminal_observations(obs: DataFrame) -> DataFrame:
    """Readings whose phase is exactly Failed or Succeeded, all columns unchanged, copies kept."""
    return obs.where(F.col("phase").isin(*TERMINAL_PHASES))


def with_fatal_waiting(obs: DataFrame) -> DataFrame:
    """Every reading with ``fatal_detail``: the containers waiting on a reason the pod cannot recover from."""
    return obs.select("obs_id", "run_id", "observed_at", fatal_detail().alias("fatal_detail"))


def with_exit_failures(obs: DataFrame) -> DataFrame:
    """Every reading with ``failed`` (phase Failed or a non-zero regular exit) and ``exit_detail``."""
    return obs.select(
        "obs_id", "run_id", "phase", exit_failed().alias("failed"), exit_detail().alias("exit_detail")
    )
