-- Reference result of phase_transitions in DuckDB SQL over the telemetry tables.
WITH d AS (
  SELECT DISTINCT ON (obs_id) * FROM pod_observations
), p AS (
  SELECT *, lag(phase) OVER w AS prev_phase, lag(observed_at) OVER w AS prev_at,
         row_number() OVER w AS rn, lead(observed_at) OVER w AS next_at
  FROM d WINDOW w AS (PARTITION BY run_id ORDER BY observed_at, obs_id)
)
SELECT prev_phase AS from_phase, phase AS to_phase, count(*) AS transitions, count(DISTINCT run_id) AS runs
FROM p WHERE rn > 1 AND prev_phase IS DISTINCT FROM phase GROUP BY 1, 2
