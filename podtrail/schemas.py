"""Schemas of the telemetry tables and the constants the run rules depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# Pod phases as Kubernetes reports them; the last two end a pod's life.
PENDING = "Pending"
RUNNING = "Running"
SUCCEEDED_PHASE = "Succeeded"
FAILED_PHASE = "Failed"
KNOWN_PHASES = (PENDING, RUNNING, SUCCEEDED_PHASE, FAILED_PHASE)
TERMINAL_PHASES = (FAILED_PHASE, SUCCEEDED_PHASE)

# Container waiting reasons after which a pod will never start on its own.
FATAL_WAITING_REASONS = (
    "CreateContainerConfigError",
    "CreateContainerError",
    "ImagePullBackOff",
    "ErrImagePull",
    "InvalidImageName",
    "CrashLoopBackOff",
)

# Characters Python's str.strip() removes by default, which status messages are
# stripped of: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
STRIPPED_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Labels every driver pod starts from, and the label holding the pod id.
APPLICATION_NAME_LABEL = "application_name"
NAMESPACE_LABEL = "namespace"
ROLE_LABEL = "spark-role"
DRIVER_ROLE = "driver"
EXECUTOR_ROLE = "executor"
POD_ID_LABEL = "deterministic_pod_id"
RESERVED_LABEL_KEYS = (APPLICATION_NAME_LABEL, NAMESPACE_LABEL, ROLE_LABEL, POD_ID_LABEL)

# Run outcomes, in the order reports list them.
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
START_FATAL = "START_FATAL"
START_TIMEOUT = "START_TIMEOUT"
RUNNING_OUTCOME = "RUNNING"
PENDING_OUTCOME = "PENDING"
STARTED = "STARTED"
OUTCOMES = (SUCCEEDED, FAILED, START_FATAL, START_TIMEOUT, RUNNING_OUTCOME, PENDING_OUTCOME)
FAILURE_OUTCOMES = (FAILED, START_FATAL, START_TIMEOUT)
FINISHED_OUTCOMES = (FAILED, SUCCEEDED)

# The client waits this long for a pod to leave Pending before giving up.
DEFAULT_STARTUP_TIMEOUT_S = 300

# Submission actions.
CREATE = "CREATE"
ATTACH = "ATTACH"
AMBIGUOUS = "AMBIGUOUS"

# Answers of a pod delete call that mean the pod is gone.
DELETED_STATUS_CODES = (200, 202, 404)

WAITING = T.StructType(
    [T.StructField("reason", T.StringType()), T.StructField("message", T.StringType())]
)
TERMINATED = T.StructType(
    [
        T.StructField("exit_code", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
CONTAINER_STATE = T.StructType(
    [T.StructField("waiting", WAITING), T.StructField("terminated", TERMINATED)]
)
CONTAINER_STATUS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("restart_count", T.IntegerType()),
        T.StructField("state", CONTAINER_STATE),
    ]
)
STATUS_LIST = T.ArrayType(CONTAINER_STATUS)

POD_OBSERVATIONS = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("wait_started_at", T.TimestampType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("container_statuses", STATUS_LIST),
        T.StructField("init_container_statuses", STATUS_LIST),
    ]
)

LABELS = T.MapType(T.StringType(), T.StringType())

RUN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("application_name", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("cpu_request", T.StringType()),
        T.StructField("memory_request", T.StringType()),
        T.StructField("secrets", T.ArrayType(T.StringType())),
        T.StructField("user_labels", LABELS),
    ]
)

PODS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("labels", LABELS),
        T.StructField("created_at", T.TimestampType()),
    ]
)

POD_DELETIONS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

POD_RECORDS_RAW = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

POD_LIFETIMES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("driver_run_id", T.LongType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("labels", LABELS),
        T.StructField("cpu_request", T.StringType()),
        T.StructField("memory_request", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("last_seen_at", T.TimestampType()),
        T.StructField("deleted_at", T.TimestampType()),
    ]
)

TABLES = {
    "pod_observations": POD_OBSERVATIONS,
    "run_requests": RUN_REQUESTS,
    "pods": PODS,
    "pod_deletions": POD_DELETIONS,
    "pod_records_raw": POD_RECORDS_RAW,
    "pod_lifetimes": POD_LIFETIMES,
}
