-- Reference result of write_table in DuckDB SQL: every reading, copies kept, plus its UTC day.
SELECT *, CAST(observed_at AS DATE) AS day FROM pod_observations
