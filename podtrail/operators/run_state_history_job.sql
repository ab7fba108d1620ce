-- Reference result of run_state_history_job in DuckDB SQL over the telemetry tables.
WITH r AS (
  SELECT DISTINCT ON (obs_id) * FROM pod_observations
), c AS (
  SELECT *, row_number() OVER w AS place,
         CASE WHEN row_number() OVER w = 1 OR phase IS DISTINCT FROM lag(phase) OVER w
                OR container_statuses IS DISTINCT FROM lag(container_statuses) OVER w
                OR init_container_statuses IS DISTINCT FROM lag(init_container_statuses) OVER w THEN 1 ELSE 0 END AS starts
  FROM r WINDOW w AS (PARTITION BY run_id ORDER BY observed_at, obs_id)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY run_id ORDER BY place) AS stretch FROM c
), g AS (
  SELECT run_id, stretch, min(observed_at) AS valid_from, max(observed_at) AS last_seen_at, count(*) AS readings FROM s GROUP BY run_id, stretch
)
SELECT g.run_id, CAST(g.stretch AS BIGINT) AS stretch, valid_from, lead(valid_from) OVER (PARTITION BY g.run_id ORDER BY g.stretch) AS valid_to,
       last_seen_at, readings, phase, container_statuses, init_container_statuses
FROM g JOIN s ON s.run_id = g.run_id AND s.stretch = g.stretch AND s.starts = 1
