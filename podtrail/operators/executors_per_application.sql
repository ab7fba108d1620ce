-- Reference result of executors_per_application in DuckDB SQL over the telemetry tables.
WITH p AS (SELECT *, labels['spark-role'] AS role, labels['application_name'] AS app FROM pods),
drv AS (SELECT DISTINCT namespace, app FROM p WHERE role = 'driver' AND app IS NOT NULL)
SELECT p.namespace, p.app AS application_name, count(*) AS executors,
       bool_or(drv.app IS NOT NULL) AS has_driver
FROM p LEFT JOIN drv ON drv.namespace = p.namespace AND drv.app = p.app
WHERE role = 'executor' GROUP BY 1, 2
