-- Reference result of terminal_observations in DuckDB SQL over the telemetry tables.
SELECT * FROM pod_observations WHERE phase IN ('Failed', 'Succeeded')
