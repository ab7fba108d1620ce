-- Reference result of user_label_key_usage in DuckDB SQL over the telemetry tables.
WITH e AS (SELECT request_id, unnest(map_entries(user_labels)) AS kv FROM run_requests WHERE user_labels IS NOT NULL)
SELECT kv.key AS key, count(*) AS requests, count(DISTINCT kv.value) AS distinct_values FROM e GROUP BY 1
