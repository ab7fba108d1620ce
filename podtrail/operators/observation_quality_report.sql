-- Reference result of observation_quality_report in DuckDB SQL over the telemetry tables.
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM pod_observations),
vary AS (SELECT run_id FROM d GROUP BY run_id HAVING count(DISTINCT wait_started_at) > 1)
SELECT 'copy_rows' AS "check", (SELECT count(*) FROM pod_observations) - (SELECT count(*) FROM d) AS rows
UNION ALL SELECT 'null_namespace', count(*) FILTER (WHERE namespace IS NULL) FROM d
UNION ALL SELECT 'null_name', count(*) FILTER (WHERE name IS NULL) FROM d
UNION ALL SELECT 'null_phase', count(*) FILTER (WHERE phase IS NULL) FROM d
UNION ALL SELECT 'unknown_phase', count(*) FILTER (WHERE phase IS NOT NULL AND phase NOT IN ('Pending','Running','Succeeded','Failed')) FROM d
UNION ALL SELECT 'before_wait', count(*) FILTER (WHERE observed_at < wait_started_at) FROM d
UNION ALL SELECT 'null_status_list', count(*) FILTER (WHERE container_statuses IS NULL) FROM d
UNION ALL SELECT 'wait_start_varies', count(*) FROM d WHERE run_id IN (SELECT run_id FROM vary)
