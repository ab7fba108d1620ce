-- Reference result of compact_observations in DuckDB SQL: one row per distinct obs_id.
SELECT * EXCLUDE (copy_no)
FROM (SELECT *, row_number() OVER (PARTITION BY obs_id) AS copy_no FROM pod_observations)
WHERE copy_no = 1
