-- Reference result of executor_lifetimes in DuckDB SQL over the telemetry tables.
WITH drivers AS (
  SELECT run_id, max(observed_at) AS driver_end FROM pod_observations GROUP BY run_id HAVING bool_or(coalesce(phase IN ('Failed', 'Succeeded'), false))
), e AS (
  SELECT l.namespace, l.labels['application_name'] AS application_name, epoch_us(coalesce(deleted_at, last_seen_at)) - epoch_us(created_at) AS life,
         d.driver_end, epoch_us(coalesce(deleted_at, last_seen_at)) - epoch_us(d.driver_end) AS over
  FROM pod_lifetimes l LEFT JOIN drivers d ON d.run_id = l.driver_run_id WHERE l.labels['spark-role'] = 'executor'
)
SELECT namespace, application_name, count(*) AS executors, avg(life) / 1e6 AS mean_lifetime_s, count(driver_end) AS measured,
       count(*) FILTER (WHERE over > 0) AS outliving, avg(over) FILTER (WHERE over > 0) / 1e6 AS mean_outlived_s, max(over) FILTER (WHERE over > 0) / 1e6 AS max_outlived_s
FROM e GROUP BY 1, 2
