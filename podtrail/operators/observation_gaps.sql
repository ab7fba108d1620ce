-- Reference result of observation_gaps in DuckDB SQL over the telemetry tables.
WITH d AS (
  SELECT DISTINCT ON (obs_id) * FROM pod_observations
), p AS (
  SELECT *, lag(phase) OVER w AS prev_phase, lag(observed_at) OVER w AS prev_at,
         row_number() OVER w AS rn, lead(observed_at) OVER w AS next_at
  FROM d WINDOW w AS (PARTITION BY run_id ORDER BY observed_at, obs_id)
)
SELECT run_id, prev_at AS gap_start, observed_at AS gap_end, (epoch_us(observed_at) - epoch_us(prev_at)) / 1e6 AS gap_s
FROM p WHERE rn > 1 AND epoch_us(observed_at) - epoch_us(prev_at) > 600000000
