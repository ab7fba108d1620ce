"""Every report and job run against a folder of telemetry tables stored as Parquet.

Each function takes a session and the folder holding ``pod_observations``,
``run_requests``, ``pods``, ``pod_lifetimes``, ``pod_deletions`` and ``pod_records_raw`` (one
``<name>.parquet`` each) and returns the result as a DataFrame. Jobs that
write tables do so under a fresh folder of the session's checkpoint root and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podtrail.operators import (
    causes,
    deletions,
    diagnostics,
    event_log,
    followups,
    history,
    labels,
    linking,
    outcomes,
    patterns,
    pods,
    readings,
    reconcile,
    record_fields,
    replay,
    requests,
    runs,
    trends,
    usage,
)
from podtrail.plans import jobs
from podtrail.schemas import POD_DELETIONS, POD_OBSERVATIONS
from podtrail.sources import tables as storage
from podtrail.sources.tables import load, table_path
from podtrail.workspace import fresh_location, materialized

READING_COLUMNS = [f.name for f in POD_OBSERVATIONS.fields]
# Readings ingested from this instant on count as newly arrived in the merge and snapshot reports.
LATE_ARRIVAL_CUTOFF = "2026-03-16T00:00:00Z"


def _obs(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "pod_observations")


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "run_requests")


def _pods(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "pods")


def _deletions(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "pod_deletions")


# Per-reading operators.

def terminal_observations(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.terminal_observations(_obs(spark, base))


def with_fatal_waiting(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.with_fatal_waiting(_obs(spark, base))


def with_exit_failures(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.with_exit_failures(_obs(spark, base))


# Verdicts and outcomes.

def startup_verdicts(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.startup_verdicts(_obs(spark, base))


def completion_verdicts(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.completion_verdicts(_obs(spark, base))


def run_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.run_outcomes(_obs(spark, base))


# Labels and submissions.

def with_run_labels(spark: SparkSession, base: str) -> DataFrame:
    return labels.with_run_labels(_requests(spark, base)).select("request_id", "labels")


def with_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    return labels.with_fingerprint(_requests(spark, base)).select("request_id", "fingerprint", "labels")


def with_selector(spark: SparkSession, base: str) -> DataFrame:
    return labels.with_selector(_requests(spark, base)).select("request_id", "selector")


def match_pods(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.match_pods(_requests(spark, base), _pods(spark, base))


def plan_submissions(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.plan_submissions(_requests(spark, base), _pods(spark, base)).select(
        "request_id", "n_matches", "action", "pod_name"
    )


def remaining_pods(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.remaining_pods(_pods(spark, base), outcomes.run_outcomes(_obs(spark, base)))


def invalid_requests(spark: SparkSession, base: str) -> DataFrame:
    return requests.invalid_requests(_requests(spark, base))


def duplicate_requests(spark: SparkSession, base: str) -> DataFrame:
    return requests.duplicate_requests(_requests(spark, base))


def namespace_label_overrides(spark: SparkSession, base: str) -> DataFrame:
    return requests.namespace_label_overrides(_requests(spark, base))


def user_label_key_usage(spark: SparkSession, base: str) -> DataFrame:
    return requests.user_label_key_usage(_requests(spark, base))


def fingerprint_collisions(spark: SparkSession, base: str) -> DataFrame:
    return requests.fingerprint_collisions(_requests(spark, base))


def resource_requests_by_namespace(spark: SparkSession, base: str) -> DataFrame:
    return requests.resource_requests_by_namespace(_requests(spark, base))


def executors_per_application(spark: SparkSession, base: str) -> DataFrame:
    return pods.executors_per_application(_pods(spark, base))


def orphan_executor_pods(spark: SparkSession, base: str) -> DataFrame:
    return pods.orphan_executor_pods(_pods(spark, base))


def ambiguity_clusters(spark: SparkSession, base: str) -> DataFrame:
    return linking.ambiguity_clusters(_requests(spark, base), _pods(spark, base))


def _request_links(spark: SparkSession, base: str) -> DataFrame:
    facts = outcomes.run_facts(_obs(spark, base))
    return linking.run_request_asof(facts, _requests(spark, base))


def run_request_asof(spark: SparkSession, base: str) -> DataFrame:
    return _request_links(spark, base)


def _linkable_runs(spark: SparkSession, base: str) -> DataFrame:
    """The per-run columns that request linking and outcome reports read, computed once."""
    facts = outcomes.run_facts(_obs(spark, base))
    return materialized(facts.select("run_id", "namespace", "name", "wait_started_at", "outcome"))


def images_by_outcome(spark: SparkSession, base: str) -> DataFrame:
    facts = _linkable_runs(spark, base)
    links = linking.run_request_asof(facts, _requests(spark, base))
    with_outcome = links.join(facts.select("run_id", "outcome"), "run_id")
    return linking.images_by_outcome(with_outcome, _requests(spark, base))


def attached_run_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return linking.attached_run_outcomes(
        _requests(spark, base), _pods(spark, base), outcomes.run_outcomes(_obs(spark, base))
    )


# Reading-level reports.

def late_observations(spark: SparkSession, base: str) -> DataFrame:
    return readings.late_observations(_obs(spark, base))


def observation_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return readings.observation_quality_report(_obs(spark, base))


def phase_transitions(spark: SparkSession, base: str) -> DataFrame:
    return readings.phase_transitions(_obs(spark, base))


def phase_dwell_times(spark: SparkSession, base: str) -> DataFrame:
    return readings.phase_dwell_times(_obs(spark, base))


def observation_gaps(spark: SparkSession, base: str) -> DataFrame:
    return readings.observation_gaps(_obs(spark, base))


def fatal_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return readings.fatal_reason_counts(_obs(spark, base))


def approx_top_waiting_reasons(spark: SparkSession, base: str) -> DataFrame:
    return readings.approx_top_waiting_reasons(_obs(spark, base))


def restart_counts_per_run(spark: SparkSession, base: str) -> DataFrame:
    return readings.restart_counts_per_run(_obs(spark, base))


def pending_backlog_timeseries(spark: SparkSession, base: str) -> DataFrame:
    return readings.pending_backlog_timeseries(_obs(spark, base))


def approx_distinct_applications(spark: SparkSession, base: str) -> DataFrame:
    return readings.approx_distinct_applications(_obs(spark, base))


def activity_after_terminal(spark: SparkSession, base: str) -> DataFrame:
    return followups.activity_after_terminal(_obs(spark, base))


def crash_loops_after_start(spark: SparkSession, base: str) -> DataFrame:
    return followups.crash_loops_after_start(_obs(spark, base))


def exit_code_counts(spark: SparkSession, base: str) -> DataFrame:
    return followups.exit_code_counts(_obs(spark, base))


# Run-level reports.

def outcome_counts_by_namespace(spark: SparkSession, base: str) -> DataFrame:
    return runs.outcome_counts_by_namespace(_obs(spark, base))


def outcome_rollup(spark: SparkSession, base: str) -> DataFrame:
    return runs.outcome_rollup(_obs(spark, base))


def outcomes_by_application(spark: SparkSession, base: str) -> DataFrame:
    return runs.outcomes_by_application(_obs(spark, base))


def top_failing_applications(spark: SparkSession, base: str) -> DataFrame:
    return runs.top_failing_applications(_obs(spark, base))


def run_summaries(spark: SparkSession, base: str) -> DataFrame:
    return runs.run_summaries(_obs(spark, base))


def startup_latency(spark: SparkSession, base: str) -> DataFrame:
    return runs.startup_latency(_obs(spark, base))


def startup_latency_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return runs.startup_latency_anomalies(_obs(spark, base))


def startup_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return runs.startup_latency_quantiles(_obs(spark, base))


def run_durations(spark: SparkSession, base: str) -> DataFrame:
    return runs.run_durations(_obs(spark, base))


def failure_rate_sliding(spark: SparkSession, base: str) -> DataFrame:
    return runs.failure_rate_sliding(_obs(spark, base))


def flaky_applications(spark: SparkSession, base: str) -> DataFrame:
    return runs.flaky_applications(_obs(spark, base))


def retry_sessions(spark: SparkSession, base: str) -> DataFrame:
    return runs.retry_sessions(_obs(spark, base))


def time_to_recovery(spark: SparkSession, base: str) -> DataFrame:
    return runs.time_to_recovery(_obs(spark, base))


def pod_name_reuse(spark: SparkSession, base: str) -> DataFrame:
    return runs.pod_name_reuse(_obs(spark, base))


def concurrent_runs(spark: SparkSession, base: str) -> DataFrame:
    return runs.concurrent_runs(_obs(spark, base))


def outcome_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Run outcomes that appeared or changed once readings ingested from the cutoff on were included."""
    return outcomes.outcome_snapshot_diff(_obs(spark, base), LATE_ARRIVAL_CUTOFF)


def hung_runs(spark: SparkSession, base: str) -> DataFrame:
    return runs.hung_runs(_obs(spark, base))


def executor_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    return pods.executor_lifetimes(load(spark, base, "pod_lifetimes"), _obs(spark, base))


def memory_shortfalls(spark: SparkSession, base: str) -> DataFrame:
    return linking.memory_shortfalls(_obs(spark, base), _requests(spark, base))


# Deletions.

def deletion_errors(spark: SparkSession, base: str) -> DataFrame:
    return deletions.deletion_errors(_deletions(spark, base))


def state_at_deletion(spark: SparkSession, base: str) -> DataFrame:
    return deletions.state_at_deletion(_deletions(spark, base), _obs(spark, base))


# Jobs that write tables.

def run_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_location(spark, "run_outcomes")
    jobs.write_run_outcomes(spark, table_path(base, "pod_observations"), out)
    return read_table_at(spark, out)


def compact_observations(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_location(spark, "compact_observations")
    jobs.compact_observations(spark, table_path(base, "pod_observations"), out)
    return read_table_at(spark, out).select(*READING_COLUMNS)


def write_table(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_location(spark, "readings_by_day")
    jobs.write_partitioned_readings(_obs(spark, base), out)
    return jobs.read_partitioned_readings(spark, out)


def read_table(spark: SparkSession, base: str) -> DataFrame:
    """The cleanup call table read by URI with a declared schema (equal to the stored one)."""
    return storage.read_table(spark, table_path(base, "pod_deletions"), "parquet", POD_DELETIONS)


def outcomes_upsert(spark: SparkSession, base: str) -> DataFrame:
    final = jobs.outcomes_upsert(
        spark, table_path(base, "pod_observations"), fresh_location(spark, "outcomes"), LATE_ARRIVAL_CUTOFF
    )
    return read_table_at(spark, final)


def read_table_at(spark: SparkSession, uri: str) -> DataFrame:
    return storage.read_table(spark, uri, "parquet")


def submission_plan_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_location(spark, "submission_plan")
    jobs.write_submission_plan(_requests(spark, base), _pods(spark, base), out)
    return read_table_at(spark, out)


def leaked_pods_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_location(spark, "leaked_pods")
    storage.write_table(jobs.leaked_pods(_pods(spark, base), outcomes.run_outcomes(_obs(spark, base))), out)
    return read_table_at(spark, out)


def cleanup_latency(spark: SparkSession, base: str) -> DataFrame:
    facts = outcomes.run_facts(_obs(spark, base)).select("run_id", "namespace", "outcome", "decided_at")
    return deletions.cleanup_latency(facts, _deletions(spark, base))


def startup_within_timeout_by_day(spark: SparkSession, base: str) -> DataFrame:
    return runs.startup_within_timeout_by_day(_obs(spark, base))


def deletion_audit_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_location(spark, "deletion_audit")
    jobs.write_deletion_audit(outcomes.run_outcomes(_obs(spark, base)), _deletions(spark, base), out)
    return read_table_at(spark, out)


def daily_run_report(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_location(spark, "daily_run_report")
    jobs.write_daily_run_report(_obs(spark, base), out)
    cols = ["day", "namespace", "runs", "succeeded", "failed", "start_fatal", "start_timeout", "running", "pending"]
    return read_table_at(spark, out).select(*cols)


def submission_outcomes(spark: SparkSession, base: str) -> DataFrame:
    facts = _linkable_runs(spark, base)
    links = linking.run_request_asof(facts, _requests(spark, base))
    report = linking.submission_outcomes(
        _requests(spark, base), _pods(spark, base), facts.select("run_id", "outcome"), links, _deletions(spark, base)
    )
    out = fresh_location(spark, "submission_outcomes")
    storage.write_table(report, out)
    return read_table_at(spark, out)


def _written(spark: SparkSession, name: str, report: DataFrame, *partition_by: str) -> DataFrame:
    """``report`` written to a fresh folder and read back, with its columns in their order."""
    out = fresh_location(spark, name)
    storage.write_table(report, out, partition_by=partition_by)
    return read_table_at(spark, out).select(*report.columns)


def submission_replay_job(spark: SparkSession, base: str) -> DataFrame:
    report = replay.submission_replay(_requests(spark, base), load(spark, base, "pod_lifetimes"), _obs(spark, base))
    return _written(spark, "submission_replay", report)


def run_state_history_job(spark: SparkSession, base: str) -> DataFrame:
    return _written(spark, "run_state_history", history.state_history(_obs(spark, base)))


def usage_by_team_job(spark: SparkSession, base: str) -> DataFrame:
    return _written(spark, "usage_by_team", usage.usage_by_team(load(spark, base, "pod_lifetimes"), _obs(spark, base)), "day")


def capacity_peaks_job(spark: SparkSession, base: str) -> DataFrame:
    return _written(spark, "capacity_peaks", usage.capacity_peaks(load(spark, base, "pod_lifetimes"), _obs(spark, base)), "day")


def failure_causes_job(spark: SparkSession, base: str) -> DataFrame:
    return _written(spark, "failure_causes", causes.failure_causes(_obs(spark, base)))


def startup_trend_job(spark: SparkSession, base: str) -> DataFrame:
    """Startup percentiles over the seven days that end with each day, from the daily summaries that it writes."""
    out = fresh_location(spark, "startup_sketches")
    storage.write_table(trends.daily_startup_sketches(_obs(spark, base)), out)
    return trends.startup_trend(read_table_at(spark, out))


def ingest_pod_records(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_location(spark, "ingest")
    jobs.ingest_pod_records(load(spark, base, "pod_records_raw"), f"{root}/readings", f"{root}/quarantine")
    return jobs.read_partitioned_readings(spark, f"{root}/readings").select(*READING_COLUMNS)


def table_round_trip(spark: SparkSession, base: str) -> DataFrame:
    results = list(jobs.round_trip(spark, _deletions(spark, base), fresh_location(spark, "round_trip")))
    return spark.createDataFrame(results, "format string, rows long, same boolean")


def run_event_log_job(spark: SparkSession, base: str) -> DataFrame:
    log = event_log.run_event_log(_obs(spark, base), _requests(spark, base), load(spark, base, "pod_lifetimes"), _deletions(spark, base))
    return _written(spark, "run_event_log", log)


def payload_fields_report(spark: SparkSession, base: str) -> DataFrame:
    return record_fields.payload_fields(load(spark, base, "pod_records_raw"))


def phase_pattern_matches(spark: SparkSession, base: str) -> DataFrame:
    """Every time a running pod was lost from sight and came back: Running, other phases, Running again."""
    return patterns.phase_interruptions(_obs(spark, base), "Running", "Running", ["Failed", "Succeeded"])
