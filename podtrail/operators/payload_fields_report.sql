-- Reference result of payload_fields_report in DuckDB SQL over the telemetry tables.
WITH parsed AS (
  SELECT record_id, source, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM pod_records_raw
), fields AS (
  SELECT DISTINCT record_id, source, received_at, regexp_replace(t.fullkey[3:], '\[[0-9]+\]', '[]', 'g') AS path,
         CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(t.type) END AS type
  FROM parsed, json_tree(payload) t WHERE json_type(payload) = 'OBJECT' AND t.fullkey <> '$'
)
SELECT path, type, count(*) AS records, count(DISTINCT source) AS sources, min(received_at) AS first_at, max(received_at) AS last_at
FROM fields GROUP BY path, type
