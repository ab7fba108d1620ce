-- Reference result of late_observations in DuckDB SQL over the telemetry tables.
WITH d AS (
  SELECT DISTINCT ON (obs_id) * FROM pod_observations
), p AS (
  SELECT *, lag(phase) OVER w AS prev_phase, lag(observed_at) OVER w AS prev_at,
         row_number() OVER w AS rn, lead(observed_at) OVER w AS next_at
  FROM d WINDOW w AS (PARTITION BY run_id ORDER BY observed_at, obs_id)
)
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, namespace, count(*) AS total,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 600000000) AS late,
       max((epoch_us(ingested_at) - epoch_us(observed_at)) / 1e6) AS max_delay_s
FROM d GROUP BY 1, 2
