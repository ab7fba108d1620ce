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
)
SELECT run_id,
       first(phase ORDER BY observed_at, obs_id) AS phase,
       first(failed ORDER BY observed_at, obs_id) AS failed,
       first(observed_at ORDER BY observed_at, obs_id) AS decided_at,
       first(exit_detail ORDER BY observed_at, obs_id) AS detail
FROM v WHERE terminal GROUP BY run_id
