-- Reference result of run_event_log_job in DuckDB SQL over the telemetry tables.
WITH r AS (
  SELECT DISTINCT ON (obs_id) *,
         len(list_filter(list_concat(coalesce(container_statuses, []), coalesce(init_container_statuses, [])),
               lambda s: coalesce(s.state.waiting.reason IN ('CreateContainerConfigError', 'CreateContainerError', 'ImagePullBackOff',
                                                             'ErrImagePull', 'InvalidImageName', 'CrashLoopBackOff'), false))) > 0 AS fatal,
         len(list_filter(coalesce(container_statuses, []), lambda s: coalesce(s.state.terminated.exit_code <> 0, false))) > 0 AS bad_exit
  FROM pod_observations
), v AS (
  SELECT *,
         CASE WHEN fatal THEN 'START_FATAL' WHEN phase IS DISTINCT FROM 'Pending' THEN 'STARTED'
              WHEN observed_at - wait_started_at > INTERVAL 300 SECOND THEN 'START_TIMEOUT' END AS verdict,
         CASE WHEN phase = 'Failed' OR (phase = 'Succeeded' AND bad_exit) THEN 'FAILED' WHEN phase = 'Succeeded' THEN 'SUCCEEDED' END AS ending
  FROM r
), facts AS (
  SELECT run_id, min(wait_started_at) AS wait_started_at,
         first(namespace ORDER BY observed_at, obs_id) FILTER (WHERE namespace IS NOT NULL) AS namespace,
         first(name ORDER BY observed_at, obs_id) FILTER (WHERE name IS NOT NULL) AS name,
         first({'v': verdict, 't': observed_at} ORDER BY observed_at, obs_id) FILTER (WHERE verdict IS NOT NULL) AS s,
         first({'v': ending, 't': observed_at} ORDER BY observed_at, obs_id) FILTER (WHERE ending IS NOT NULL) AS e
  FROM v GROUP BY run_id
), decided AS (
  SELECT *, CASE WHEN s.v = 'STARTED' THEN e.v ELSE s.v END AS outcome, CASE WHEN s.v = 'STARTED' THEN e.t ELSE s.t END AS decided_at FROM facts
), phases AS (
  SELECT run_id, observed_at, obs_id, phase,
         row_number() OVER w = 1 OR phase IS DISTINCT FROM lag(phase) OVER w AS changed
  FROM r WINDOW w AS (PARTITION BY run_id ORDER BY observed_at, obs_id)
), requested AS (
  SELECT d.run_id, max_by(q.submitted_at, (q.submitted_at, q.request_id)) AS "at", max_by(q.request_id, (q.submitted_at, q.request_id)) AS request_id
  FROM decided d JOIN run_requests q ON q.namespace = d.namespace AND q.application_name = d.name AND q.submitted_at <= d.wait_started_at
  GROUP BY d.run_id
), events AS (
  SELECT run_id, "at", 1 AS kind, 'SUBMITTED' AS event, CAST(request_id AS VARCHAR) AS detail, 0 AS id FROM requested
  UNION ALL SELECT run_id, created_at, 2, 'CREATED', NULL, 0 FROM pod_lifetimes
  UNION ALL SELECT run_id, wait_started_at, 3, 'WAITING', NULL, 0 FROM decided
  UNION ALL SELECT run_id, observed_at, 4, 'PHASE', phase, obs_id FROM phases WHERE changed
  UNION ALL SELECT run_id, decided_at, 5, 'DECIDED', outcome, 0 FROM decided
  UNION ALL SELECT run_id, requested_at, 6, 'DELETE_CALL', CAST(status_code AS VARCHAR), call_id FROM pod_deletions
  UNION ALL SELECT run_id, deleted_at, 7, 'GONE', NULL, 0 FROM pod_lifetimes
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY "at", kind, id) AS seq, "at", event, detail
FROM events WHERE "at" IS NOT NULL AND run_id IN (SELECT run_id FROM facts)
