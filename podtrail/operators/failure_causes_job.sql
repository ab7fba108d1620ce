-- Reference result of failure_causes_job in DuckDB SQL over the telemetry tables.
WITH white AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w
), r AS (
  SELECT o.*,
         list_filter(list_concat(coalesce(container_statuses, []), coalesce(init_container_statuses, [])),
                     lambda s: coalesce(s.state.waiting.reason IN ('CreateContainerConfigError', 'CreateContainerError', 'ImagePullBackOff', 'ErrImagePull', 'InvalidImageName', 'CrashLoopBackOff'), false)) AS waits,
         list_filter(coalesce(container_statuses, []), lambda s: coalesce(s.state.terminated.exit_code <> 0, false)) AS exits
  FROM pod_observations o
), v AS (
  SELECT *, CASE WHEN len(waits) > 0 THEN 'START_FATAL' WHEN phase IS DISTINCT FROM 'Pending' THEN 'STARTED'
                 WHEN epoch_us(observed_at) - epoch_us(wait_started_at) > 300000000 THEN 'START_TIMEOUT' END AS verdict,
         coalesce(phase IN ('Failed', 'Succeeded'), false) AS terminal, coalesce(phase = 'Failed', false) OR len(exits) > 0 AS failed
  FROM r
), s AS (
  SELECT run_id,
         first(verdict ORDER BY observed_at, obs_id) FILTER (WHERE verdict IS NOT NULL) AS verdict,
         first(observed_at ORDER BY observed_at, obs_id) FILTER (WHERE verdict IS NOT NULL) AS s_at,
         first(waits ORDER BY observed_at, obs_id) FILTER (WHERE verdict IS NOT NULL) AS waits,
         first(failed ORDER BY observed_at, obs_id) FILTER (WHERE terminal) AS failed,
         first(observed_at ORDER BY observed_at, obs_id) FILTER (WHERE terminal) AS t_at,
         first(exits ORDER BY observed_at, obs_id) FILTER (WHERE terminal) AS exits,
         first(namespace ORDER BY observed_at, obs_id) FILTER (WHERE namespace IS NOT NULL) AS namespace,
         first(name ORDER BY observed_at, obs_id) FILTER (WHERE name IS NOT NULL) AS name
  FROM v GROUP BY run_id
), f AS (
  SELECT 'START_FATAL' AS outcome, s_at AS decided, namespace, name, waits[1].state.waiting.reason AS reason, waits[1].state.waiting.message AS message
  FROM s WHERE verdict = 'START_FATAL'
  UNION ALL
  SELECT 'FAILED', t_at, namespace, name, exits[1].state.terminated.reason, exits[1].state.terminated.message
  FROM s WHERE verdict = 'STARTED' AND failed
), c AS (
  SELECT f.*, regexp_replace(regexp_replace(trim(list_filter(string_split(trim(message, w), chr(10)),
           lambda x: trim(x, w) <> '' AND strpos(w, left(x, 1)) = 0)[-1], w), '"[^"]*"', '""', 'g'), '[0-9]+', '#', 'g') AS cause
  FROM f, white
)
SELECT outcome, reason, cause, count(*) AS runs, count(DISTINCT (coalesce(namespace, chr(1)), coalesce(name, chr(1)))) AS applications,
       min(decided) AS first_at, max(decided) AS last_at
FROM c GROUP BY outcome, reason, cause
