-- Reference result of pending_backlog_timeseries in DuckDB SQL over the telemetry tables.
SELECT to_timestamp(floor(epoch_us(observed_at) / 300000000) * 300) AS window_start, namespace,
       count(DISTINCT run_id) AS pending_runs, count(DISTINCT obs_id) AS readings
FROM pod_observations WHERE phase = 'Pending' GROUP BY 1, 2
