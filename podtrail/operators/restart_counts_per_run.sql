-- Reference result of restart_counts_per_run in DuckDB SQL over the telemetry tables.
WITH s AS (
  SELECT run_id, 'regular' AS kind, unnest(coalesce(container_statuses, [])) AS st FROM pod_observations
  UNION ALL
  SELECT run_id, 'init' AS kind, unnest(coalesce(init_container_statuses, [])) AS st FROM pod_observations
), runs AS (SELECT DISTINCT run_id FROM pod_observations)
SELECT runs.run_id, max(st.restart_count) AS max_restarts,
       count(DISTINCT CASE WHEN st.name IS NOT NULL AND st.restart_count > 0 THEN kind || ':' || st.name END) AS containers_restarted
FROM runs LEFT JOIN s USING (run_id) GROUP BY runs.run_id
