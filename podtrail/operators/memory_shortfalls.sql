-- Reference result of memory_shortfalls in DuckDB SQL over the telemetry tables.
WITH -- Per-reading diagnostics over pod_observations (DuckDB).
r AS (
  SELECT *,
         CASE WHEN len(f_hits) > 0 THEN array_to_string(f_hits, '; ') END AS fatal_detail,
         (phase IS NOT DISTINCT FROM 'Failed') OR len(e_hits) > 0 AS failed,
         CASE WHEN (phase IS NOT DISTINCT FROM 'Failed') OR len(e_hits) > 0
              THEN array_to_string(e_hits, '; ') END AS exit_detail
  FROM (
    SELECT o.*,
           list_concat(
             list_transform(
               list_filter(coalesce(container_statuses, []),
                           lambda s: coalesce(s.state.waiting.reason IN ('CreateContainerConfigError', 'CreateContainerError', 'ImagePullBackOff', 'ErrImagePull', 'InvalidImageName', 'CrashLoopBackOff'), false)),
               lambda s: coalesce(s.name, '<unknown>') || ' reason=' || s.state.waiting.reason
                         || ' message=' || coalesce(trim(s.state.waiting.message, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '')),
             list_transform(
               list_filter(coalesce(init_container_statuses, []),
                           lambda s: coalesce(s.state.waiting.reason IN ('CreateContainerConfigError', 'CreateContainerError', 'ImagePullBackOff', 'ErrImagePull', 'InvalidImageName', 'CrashLoopBackOff'), false)),
               lambda s: coalesce(s.name, '<unknown>') || ' reason=' || s.state.waiting.reason
                         || ' message=' || coalesce(trim(s.state.waiting.message, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''))
           ) AS f_hits,
           list_transform(
             list_filter(coalesce(container_statuses, []),
                         lambda s: coalesce(s.state.terminated.exit_code <> 0, false)),
             lambda s: coalesce(s.name, '<unknown>') || '=exit_code:' || CAST(s.state.terminated.exit_code AS VARCHAR)
                       || ' reason:' || coalesce(s.state.terminated.reason, '')
                       || ' message:' || coalesce(trim(s.state.terminated.message, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '')
           ) AS e_hits
    FROM pod_observations o
  )
), v AS (
  SELECT *,
         CASE WHEN fatal_detail IS NOT NULL THEN 'START_FATAL'
              WHEN phase IS DISTINCT FROM 'Pending' THEN 'STARTED'
              WHEN epoch_us(observed_at) - epoch_us(wait_started_at) > 300000000 THEN 'START_TIMEOUT'
         END AS start_verdict,
         coalesce(phase IN ('Failed', 'Succeeded'), false) AS terminal
  FROM r
), d AS (
  SELECT DISTINCT ON (obs_id) * FROM pod_observations
), facts AS (
  SELECT run_id,
         first(namespace ORDER BY observed_at, obs_id) FILTER (WHERE namespace IS NOT NULL) AS namespace,
         first(name ORDER BY observed_at, obs_id) FILTER (WHERE name IS NOT NULL) AS name,
         min(wait_started_at) AS wait_started_at,
         min(observed_at) AS first_seen,
         max(observed_at) AS last_seen,
         first(start_verdict ORDER BY observed_at, obs_id) FILTER (WHERE start_verdict IS NOT NULL) AS sv,
         first(observed_at ORDER BY observed_at, obs_id) FILTER (WHERE start_verdict IS NOT NULL) AS s_at,
         first(obs_id ORDER BY observed_at, obs_id) FILTER (WHERE start_verdict IS NOT NULL) AS s_id,
         first(fatal_detail ORDER BY observed_at, obs_id) FILTER (WHERE start_verdict IS NOT NULL) AS s_detail,
         first(failed ORDER BY observed_at, obs_id) FILTER (WHERE terminal) AS t_failed,
         first(observed_at ORDER BY observed_at, obs_id) FILTER (WHERE terminal) AS t_at,
         first(obs_id ORDER BY observed_at, obs_id) FILTER (WHERE terminal) AS t_id,
         first(exit_detail ORDER BY observed_at, obs_id) FILTER (WHERE terminal) AS t_detail,
         count(*) FILTER (WHERE terminal) AS n_terminal
  FROM v GROUP BY run_id
), ro AS (
  SELECT *,
         CASE WHEN sv IS NULL THEN 'PENDING' WHEN sv <> 'STARTED' THEN sv
              WHEN n_terminal = 0 THEN 'RUNNING' WHEN t_failed THEN 'FAILED' ELSE 'SUCCEEDED' END AS outcome,
         CASE WHEN sv IS NULL THEN NULL WHEN sv <> 'STARTED' THEN s_at ELSE t_at END AS decided_at,
         CASE WHEN sv IS NULL THEN NULL WHEN sv <> 'STARTED' THEN s_detail ELSE t_detail END AS detail
  FROM facts
), run_request AS (
  SELECT ro.run_id,
         (SELECT request_id FROM run_requests q WHERE q.namespace = ro.namespace AND q.application_name = ro.name AND q.submitted_at <= ro.wait_started_at
          ORDER BY submitted_at DESC, request_id DESC LIMIT 1) AS request_id
  FROM ro
), killed AS (
  SELECT DISTINCT ro.run_id FROM ro JOIN pod_observations o ON o.obs_id = ro.t_id AND o.run_id = ro.run_id
  WHERE ro.outcome = 'FAILED' AND len(list_filter(coalesce(o.container_statuses, []),
    lambda s: coalesce(s.state.terminated.exit_code = 137, false) OR coalesce(s.state.terminated.reason = 'OOMKilled', false))) > 0
), runs AS (
  SELECT q.namespace, q.application_name, ro.outcome, k.run_id IS NOT NULL AS oom,
         CASE WHEN regexp_full_match(trim(memory_request, ' '), '([0-9]+(\.[0-9]*)?|\.[0-9]+)(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)?')
            THEN CAST(regexp_extract(trim(memory_request, ' '), '^([0-9]+(\.[0-9]*)?|\.[0-9]+)', 1) AS DOUBLE) *
                 CASE regexp_extract(trim(memory_request, ' '), '(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)$', 1)
                   WHEN '' THEN 1 WHEN 'm' THEN 0.001 WHEN 'k' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'G' THEN 1e9
                   WHEN 'T' THEN 1e12 WHEN 'P' THEN 1e15 WHEN 'Ki' THEN 1024 WHEN 'Mi' THEN 1048576
                   WHEN 'Gi' THEN 1073741824 WHEN 'Ti' THEN 1099511627776 WHEN 'Pi' THEN 1125899906842624 END END AS mem
  FROM run_request JOIN run_requests q USING (request_id) JOIN ro USING (run_id) LEFT JOIN killed k USING (run_id)
), short AS (
  SELECT namespace, application_name, count(*) AS runs, count(*) FILTER (WHERE oom) AS oom_runs, max(mem) FILTER (WHERE oom) AS highest_oom_bytes
  FROM runs GROUP BY 1, 2 HAVING bool_or(oom)
)
SELECT s.*, (SELECT min(mem) FROM runs r WHERE r.namespace = s.namespace AND r.application_name = s.application_name
             AND r.outcome = 'SUCCEEDED' AND r.mem > s.highest_oom_bytes) AS enough_bytes
FROM short s
