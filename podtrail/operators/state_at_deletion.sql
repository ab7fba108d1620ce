-- Reference result of state_at_deletion in DuckDB SQL over the telemetry tables.
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM pod_observations)
SELECT c.call_id, c.run_id,
       (SELECT phase FROM d WHERE d.run_id = c.run_id AND d.observed_at <= c.requested_at ORDER BY observed_at DESC, obs_id DESC LIMIT 1) AS phase_at_call,
       (SELECT observed_at FROM d WHERE d.run_id = c.run_id AND d.observed_at <= c.requested_at ORDER BY observed_at DESC, obs_id DESC LIMIT 1) AS observed_at
FROM pod_deletions c WHERE c.run_id IS NOT NULL
