-- Reference result of invalid_requests in DuckDB SQL over the telemetry tables.
SELECT request_id, application_name, namespace,
       NOT coalesce(regexp_full_match(application_name, '[a-z0-9]([a-z0-9-]*[a-z0-9])?') AND length(application_name) <= 63, false) AS bad_name,
       NOT coalesce(regexp_full_match(namespace, '[a-z0-9]([a-z0-9-]*[a-z0-9])?') AND length(namespace) <= 63, false) AS bad_namespace
FROM run_requests
WHERE NOT coalesce(regexp_full_match(application_name, '[a-z0-9]([a-z0-9-]*[a-z0-9])?') AND length(application_name) <= 63, false)
   OR NOT coalesce(regexp_full_match(namespace, '[a-z0-9]([a-z0-9-]*[a-z0-9])?') AND length(namespace) <= 63, false)
