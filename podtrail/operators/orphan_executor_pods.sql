-- Reference result of orphan_executor_pods in DuckDB SQL over the telemetry tables.
WITH p AS (SELECT *, labels['spark-role'] AS role, labels['application_name'] AS app FROM pods),
drv AS (SELECT DISTINCT namespace, app FROM p WHERE role = 'driver' AND app IS NOT NULL)
SELECT run_id, namespace, name, app AS application_name, created_at FROM p
WHERE role = 'executor' AND NOT EXISTS (SELECT 1 FROM drv WHERE drv.namespace = p.namespace AND drv.app = p.app)
