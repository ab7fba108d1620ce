-- Reference result of attached_run_outcomes in DuckDB SQL over the telemetry tables.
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
),
lab AS (
  SELECT q.*,
         map_concat(MAP {'application_name': q.application_name, 'namespace': q.namespace, 'spark-role': 'driver'},
                    coalesce(q.user_labels, MAP([]::VARCHAR[], []::VARCHAR[]))) AS labels0
  FROM run_requests q
), fp AS (
  SELECT *,
         substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8')
                     || encode(array_to_string(list_transform(list_sort(map_entries(labels0)), lambda e: e.key || '-' || e.value), ''))), 1, 8) AS fingerprint,
         array_to_string(list_transform(list_sort(map_entries(labels0)), lambda e: e.key || '=' || e.value), ',') AS label_set
  FROM lab
), fl AS (
  SELECT *, map_concat(labels0, MAP {'deterministic_pod_id': fingerprint}) AS labels,
         array_to_string(list_transform(list_sort(map_entries(map_concat(labels0, MAP {'deterministic_pod_id': fingerprint}))),
                                        lambda e: e.key || '=' || e.value), ',') AS selector
  FROM fp
), mp AS (
  SELECT fl.request_id, p.run_id, p.name
  FROM fl JOIN pods p ON p.namespace = fl.namespace AND p.labels['deterministic_pod_id'] = fl.fingerprint
  WHERE len(list_filter(map_entries(fl.labels), lambda e: p.labels[e.key] IS DISTINCT FROM e.value)) = 0
), plan AS (
  SELECT fl.request_id, fl.fingerprint, fl.selector, count(mp.run_id) AS n_matches,
         CASE count(mp.run_id) WHEN 0 THEN 'CREATE' WHEN 1 THEN 'ATTACH' ELSE 'AMBIGUOUS' END AS action,
         CASE WHEN count(mp.run_id) = 1 THEN min(mp.name) END AS pod_name,
         CASE WHEN count(mp.run_id) = 1 THEN min(mp.run_id) END AS attached_run_id
  FROM fl LEFT JOIN mp USING (request_id) GROUP BY fl.request_id, fl.fingerprint, fl.selector
)
SELECT plan.request_id, attached_run_id AS run_id, ro.outcome
FROM plan LEFT JOIN ro ON ro.run_id = plan.attached_run_id WHERE action = 'ATTACH'
