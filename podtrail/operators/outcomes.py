"""Startup, completion and overall verdicts per run.

All verdicts come from one ``groupBy('run_id')`` whose aggregates are
conditional minimums of ``struct(observed_at, obs_id, ...)``: the smallest
struct among the readings passing a test is the earliest such reading, with
ties broken by ``obs_id``. Minimums are idempotent, so re-delivered copies of a
reading change nothing and no de-duplication shuffle is needed, and they merge
map-side, so a run holding a large share of all readings (a long streaming
run) is pre-aggregated in every input task instead of landing whole in one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.functions.statuses import exit_detail, exit_failed, fatal_detail, has_fatal_waiting
from podtrail.functions.time import micros_between, seconds_to_micros
from podtrail.schemas import (
    DEFAULT_STARTUP_TIMEOUT_S,
    FAILED,
    PENDING,
    PENDING_OUTCOME,
    RUNNING_OUTCOME,
    START_FATAL,
    START_TIMEOUT,
    STARTED,
    SUCCEEDED,
    TERMINAL_PHASES,
)

_FATAL = "_fatal_detail"
# More than there are bigint values.
ID_RANGE = Decimal(2 * 10**19)


def _startup_code(timeout_s: float) -> Column:
    """The first startup test a reading passes, or null."""
    late = micros_between("observed_at", "wait_started_at") > F.lit(seconds_to_micros(timeout_s))
    return (
        F.when(F.col(_FATAL).isNotNull(), F.lit(START_FATAL))
        .when(~F.col("phase").eqNullSafe(F.lit(PENDING)), F.lit(STARTED))
        .when(late, F.lit(START_TIMEOUT))
    )


def _is_terminal() -> Column:
    return F.coalesce(F.col("phase").isin(*TERMINAL_PHASES), F.lit(False))


def startup_candidate(timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> Column:
    """A reading that settles startup as struct(observed_at, obs_id, verdict, detail); null otherwise."""
    code = _startup_code(timeout_s)
    decided = F.struct(
        F.col("observed_at"),
        F.col("obs_id"),
        code.alias("verdict"),
        F.when(code == F.lit(START_FATAL), F.col(_FATAL)).alias("detail"),
    )
    return F.when(code.isNotNull(), decided)


def completion_candidate(detail: Column | None = None) -> Column:
    """A terminal reading as struct(observed_at, obs_id, phase, failed, detail); null otherwise. The detail tells the exits unless given."""
    decided = F.struct(
        F.col("observed_at"),
        F.col("obs_id"),
        F.col("phase"),
        exit_failed().alias("failed"),
        (exit_detail() if detail is None else detail).alias("detail"),
    )
    return F.when(_is_terminal(), decided)


def with_decisions(
    obs: DataFrame,
    timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S,
    keep=("run_id",),
    with_detail: bool = True,
    described: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Each reading reduced to the ``keep`` columns and its ``_start`` and ``_end`` candidates.

    The candidates are small structs built once per reading, before any
    shuffle, so the map-side aggregation sorts and spills only them and never
    the container status arrays. Without ``with_detail`` they hold no failure
    text either, which can be several KB a reading; the verdicts are the same.
    ``described`` gives other details than the text: those of a fatal waiting
    reading, which must not be null, and those of a failed terminal one.
    """
    fatal = has_fatal_waiting("container_statuses", "init_container_statuses")
    if described is not None:
        waiting, ended = F.when(fatal, described[0]), F.when(exit_failed(), described[1])
    elif with_detail:
        waiting, ended = fatal_detail(), exit_detail()
    else:
        waiting, ended = F.when(fatal, F.lit("")), F.lit(None).cast("string")
    # Computed once per reading; the detail is only built for hits.
    return obs.withColumn(_FATAL, waiting).select(
        *keep, startup_candidate(timeout_s).alias("_start"), completion_candidate(ended).alias("_end")
    )


def startup_aggregate() -> Column:
    """Earliest reading that settles startup, over the ``_start`` candidates of ``with_decisions``."""
    return F.min("_start").alias("_start")


def completion_aggregate() -> Column:
    """Earliest terminal reading, over the ``_end`` candidates of ``with_decisions``."""
    return F.min("_end").alias("_end")


def outcome_columns(start_col: str = "_start", end_col: str = "_end") -> list[Column]:
    """outcome, decided_at and detail from the startup and completion aggregates (``_start``, ``_end``)."""
    start, end = F.col(start_col), F.col(end_col)
    startup_ended = start["verdict"] != F.lit(STARTED)
    outcome = (
        F.when(start.isNull(), F.lit(PENDING_OUTCOME))
        .when(startup_ended, start["verdict"])
        .when(end.isNull(), F.lit(RUNNING_OUTCOME))
        .when(end["failed"], F.lit(FAILED))
        .otherwise(F.lit(SUCCEEDED))
    )
    decided_at = F.when(startup_ended, start["observed_at"]).otherwise(end["observed_at"])
    detail = F.when(startup_ended, start["detail"]).otherwise(end["detail"])
    return [outcome.alias("outcome"), decided_at.alias("decided_at"), detail.alias("detail")]


def startup_verdicts(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Per run, the first reading that settles startup: STARTED, START_FATAL, START_TIMEOUT or PENDING.

    Each reading is tested in order: a fatal waiting reason gives START_FATAL;
    a phase other than exactly Pending (null included) gives STARTED; more
    than ``timeout_s`` after the wait began gives START_TIMEOUT. The earliest
    reading passing any test decides; with none the run is still PENDING.
    """
    start = F.col("_start")
    return (
        with_decisions(obs, timeout_s)
        .groupBy("run_id")
        .agg(startup_aggregate())
        .select(
            "run_id",
            F.coalesce(start["verdict"], F.lit(PENDING_OUTCOME)).alias("verdict"),
            start["observed_at"].alias("decided_at"),
            start["detail"].alias("detail"),
        )
    )


def completion_verdicts(obs: DataFrame) -> DataFrame:
    """Per run with a terminal reading, its first one: phase, whether it failed, when and why.

    Runs without a Failed or Succeeded reading give no row. The filter runs
    before the shuffle and reaches the Parquet scan as a pushed predicate.
    """
    end = F.col("_end")
    return (
        obs.where(F.col("phase").isin(*TERMINAL_PHASES))
        .select("run_id", completion_candidate().alias("_end"))
        .groupBy("run_id")
        .agg(completion_aggregate())
        .select(
            "run_id",
            end["phase"].alias("phase"),
            end["failed"].alias("failed"),
            end["observed_at"].alias("decided_at"),
            end["detail"].alias("detail"),
        )
    )


def run_outcomes(obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """One outcome per run: startup first, then the first terminal reading.

    START_FATAL and START_TIMEOUT end a run whatever follows; after STARTED
    the first Failed or Succeeded reading gives FAILED or SUCCEEDED; without
    one the run is RUNNING. One shuffle, no join.
    """
    return (
        with_decisions(obs, timeout_s)
        .groupBy("run_id")
        .agg(startup_aggregate(), completion_aggregate())
        .select("run_id", *outcome_columns())
    )


def outcome_snapshot_diff(obs: DataFrame, cutoff: str, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S) -> DataFrame:
    """Runs whose outcome appeared or changed once readings ingested from ``cutoff`` on were included.

    The outcome before (readings ingested before ``cutoff``) and after (all
    readings) come from one aggregation: the "before" candidates are the same
    structs restricted to the earlier readings, so the readings are scanned and
    shuffled once. A run without earlier readings is NEW; one whose outcome,
    decided_at or detail differs (nulls equal) is CHANGED; others give no row.
    """
    before = F.col("ingested_at") < F.lit(cutoff).cast("timestamp")
    per_run = (
        with_decisions(obs, timeout_s, keep=("run_id", before.alias("_before")))
        .groupBy("run_id")
        .agg(
            startup_aggregate(),
            completion_aggregate(),
            F.min(F.when(F.col("_before"), F.col("_start"))).alias("_old_start"),
            F.min(F.when(F.col("_before"), F.col("_end"))).alias("_old_end"),
            F.max("_before").alias("_in_old"),
        )
    )
    names = ("outcome", "decided_at", "detail")
    new_cols = outcome_columns()
    old_cols = [c.alias(f"old_{n}") for c, n in zip(outcome_columns("_old_start", "_old_end"), names)]
    d = per_run.select("run_id", "_in_old", *new_cols, *old_cols)
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"old_{n}"))
    change = F.when(~F.col("_in_old"), F.lit("NEW")).when(~same, F.lit("CHANGED"))
    return d.select(
        "run_id",
        change.alias("change"),
        F.when(F.col("_in_old"), F.col("old_outcome")).alias("old_outcome"),
        F.col("outcome").alias("new_outcome"),
    ).where(F.col("change").isNotNull())


def earliest_non_null(column: str) -> Column:
    value = F.col(column)
    return F.when(value.isNotNull(), F.struct("observed_at", "obs_id", value))


def _alike_readings(obs: DataFrame, timeout_s: float, described: tuple[Column, Column] | None) -> DataFrame:
    """A run's readings that say the same, as one row with the candidates of the earliest of them.

    A run has few such rows. Everything aggregated here has a fixed width, so Spark keeps one entry per row of
    the result and need not sort the readings of an input split, as it does for a minimum of structs.
    """
    start, end = F.col("_start"), F.col("_end")
    read = with_decisions(
        obs, timeout_s, ("run_id", "wait_started_at", "observed_at", "obs_id", "namespace", "name"), with_detail=False, described=described
    )
    # The time and the id as one number in the order of the pair: the factor leaves room for every id.
    place = F.coalesce(F.unix_micros("observed_at"), F.lit(0)).cast("decimal(19,0)") * F.lit(ID_RANGE)
    said = {
        "verdict": start["verdict"], "start_detail": start["detail"], "phase": end["phase"], "failed": end["failed"], "end_detail": end["detail"],
        "timed": F.col("observed_at").isNotNull(), "numbered": F.col("obs_id").isNotNull(),
    }
    alike = read.groupBy("run_id", "namespace", "name", *[c.alias(n) for n, c in said.items()]).agg(
        F.min("wait_started_at").alias("wait_started_at"),
        F.min("observed_at").alias("observed_at"),
        F.max("observed_at").alias("last_seen"),
        F.min(place + F.coalesce("obs_id", F.lit(0)).cast("decimal(19,0)")).alias("place"),
    )
    alike = alike.withColumn("obs_id", F.when(F.col("numbered"), (F.col("place") - place).cast("long")))
    decided = ["observed_at", "obs_id"]
    return alike.select(
        "run_id",
        "wait_started_at",
        F.col("observed_at").alias("first_seen"),
        "last_seen",
        earliest_non_null("namespace").alias("_namespace"),
        earliest_non_null("name").alias("_name"),
        F.when(F.col("verdict").isNotNull(), F.struct(*decided, "verdict", F.col("start_detail").alias("detail"))).alias("_start"),
        F.when(F.col("failed").isNotNull(), F.struct(*decided, "phase", "failed", F.col("end_detail").alias("detail"))).alias("_end"),
    )


def run_facts(
    obs: DataFrame, timeout_s: float = DEFAULT_STARTUP_TIMEOUT_S, described: tuple[Column, Column] | None = None
) -> DataFrame:
    """Everything per run from one pass over the readings: where it ran, when it was seen and how it ended.

    Columns: run_id, namespace and name (the non-null values of the earliest
    reading having each), wait_started_at (least), first_seen, last_seen,
    startup verdict and time, completion time, outcome, decided_at, and with
    ``described`` (see :func:`with_decisions`) the detail of the outcome.
    Catalyst prunes the aggregates a caller does not select.
    """
    start, end = F.col("_start"), F.col("_end")
    return (
        _alike_readings(obs, timeout_s, described)
        .groupBy("run_id")
        .agg(
            F.min("_namespace")["namespace"].alias("namespace"),
            F.min("_name")["name"].alias("name"),
            F.min("wait_started_at").alias("wait_started_at"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            startup_aggregate(),
            completion_aggregate(),
        )
        .select(
            "run_id",
            "namespace",
            "name",
            "wait_started_at",
            "first_seen",
            "last_seen",
            F.coalesce(start["verdict"], F.lit(PENDING_OUTCOME)).alias("startup"),
            start["observed_at"].alias("started_at"),
            start["obs_id"].alias("started_obs_id"),
            end["observed_at"].alias("completed_at"),
            end["obs_id"].alias("completed_obs_id"),
            *outcome_columns()[: 2 if described is None else 3],
        )
    )
