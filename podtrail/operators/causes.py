"""Failed runs grouped by what their containers reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.functions.causes import message_template
from podtrail.functions.statuses import first_exit, first_fatal
from podtrail.operators.outcomes import run_facts
from podtrail.schemas import DEFAULT_STARTUP_TIMEOUT_S, FAILED, START_FATAL


def failure_causes(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Per outcome, reason and cause: the runs that failed so, their applications, and the first and last time.

    ``reason`` and the message come from the first container that explains the outcome; ``cause`` is the
    message's telling line without its variable parts, so the same fault is one row across applications.
    Causes are read before the readings are shuffled, so the long messages do not move.
    """

    def told(state: Column) -> Column:
        return F.struct(state["reason"].alias("reason"), message_template(state["message"]).alias("cause"))

    facts = run_facts(obs, timeout_s, described=(told(first_fatal()), told(first_exit())))
    failed = facts.where(F.col("outcome").isin(FAILED, START_FATAL)).select("outcome", "detail.*", "namespace", "name", "decided_at")
    # Counted per application first, so that a very common cause is spread over tasks.
    counted = failed.groupBy("outcome", "reason", "cause", "namespace", "name").agg(
        F.count("*").alias("n"), F.min("decided_at").alias("first"), F.max("decided_at").alias("last")
    )
    return counted.groupBy("outcome", "reason", "cause").agg(
        F.sum("n").alias("runs"), F.count("*").alias("applications"), F.min("first").alias("first_at"), F.max("last").alias("last_at")
    )
