-- Reference result of read_table in DuckDB SQL: the stored cleanup calls, unchanged.
SELECT * FROM pod_deletions
