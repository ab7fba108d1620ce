-- Reference result of namespace_label_overrides in DuckDB SQL over the telemetry tables.
SELECT request_id,
       list_sort(list_filter(map_keys(user_labels), lambda k: k IN ('application_name', 'namespace', 'spark-role', 'deterministic_pod_id'))) AS keys,
       coalesce(user_labels['namespace'] <> namespace, false) AS namespace_differs
FROM run_requests
WHERE len(list_filter(map_keys(coalesce(user_labels, MAP([]::VARCHAR[], []::VARCHAR[]))), lambda k: k IN ('application_name', 'namespace', 'spark-role', 'deterministic_pod_id'))) > 0
