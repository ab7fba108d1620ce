-- Reference result of deletion_errors in DuckDB SQL over the telemetry tables.
SELECT namespace, status_code, count(*) AS calls, count(DISTINCT name) AS pods, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM pod_deletions WHERE status_code NOT IN (200, 202, 404) GROUP BY 1, 2
