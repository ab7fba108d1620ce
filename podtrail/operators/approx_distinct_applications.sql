-- Reference result of approx_distinct_applications in DuckDB SQL, with exact counts:
-- distinct (namespace, name) applications and distinct readings per UTC day.
SELECT day, apps, readings FROM (
  SELECT CAST(observed_at AS DATE) AS day,
         count(DISTINCT [namespace, name]) FILTER (WHERE namespace IS NOT NULL AND name IS NOT NULL) AS apps,
         count(DISTINCT obs_id) AS readings
  FROM pod_observations GROUP BY 1
) WHERE apps > 0
