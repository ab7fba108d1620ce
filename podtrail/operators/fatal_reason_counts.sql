-- Reference result of fatal_reason_counts in DuckDB SQL over the telemetry tables.
WITH s AS (
  SELECT obs_id, run_id, 'regular' AS kind, unnest(coalesce(container_statuses, [])) AS st FROM pod_observations
  UNION ALL
  SELECT obs_id, run_id, 'init' AS kind, unnest(coalesce(init_container_statuses, [])) AS st FROM pod_observations
)
SELECT st.state.waiting.reason AS reason, kind, count(DISTINCT obs_id) AS readings, count(DISTINCT run_id) AS runs
FROM s WHERE st.state.waiting.reason IN ('CreateContainerConfigError','CreateContainerError','ImagePullBackOff','ErrImagePull','InvalidImageName','CrashLoopBackOff') GROUP BY 1, 2
