-- Reference result of resource_requests_by_namespace in DuckDB SQL over the telemetry tables.
WITH a AS (
  SELECT namespace, CASE WHEN regexp_full_match(trim(cpu_request, ' '), '([0-9]+(\.[0-9]*)?|\.[0-9]+)(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)?')
            THEN CAST(regexp_extract(trim(cpu_request, ' '), '^([0-9]+(\.[0-9]*)?|\.[0-9]+)', 1) AS DOUBLE) *
                 CASE regexp_extract(trim(cpu_request, ' '), '(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)$', 1)
                   WHEN '' THEN 1 WHEN 'm' THEN 0.001 WHEN 'k' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'G' THEN 1e9
                   WHEN 'T' THEN 1e12 WHEN 'P' THEN 1e15 WHEN 'Ki' THEN 1024 WHEN 'Mi' THEN 1048576
                   WHEN 'Gi' THEN 1073741824 WHEN 'Ti' THEN 1099511627776 WHEN 'Pi' THEN 1125899906842624 END END AS cpu, CASE WHEN regexp_full_match(trim(memory_request, ' '), '([0-9]+(\.[0-9]*)?|\.[0-9]+)(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)?')
            THEN CAST(regexp_extract(trim(memory_request, ' '), '^([0-9]+(\.[0-9]*)?|\.[0-9]+)', 1) AS DOUBLE) *
                 CASE regexp_extract(trim(memory_request, ' '), '(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)$', 1)
                   WHEN '' THEN 1 WHEN 'm' THEN 0.001 WHEN 'k' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'G' THEN 1e9
                   WHEN 'T' THEN 1e12 WHEN 'P' THEN 1e15 WHEN 'Ki' THEN 1024 WHEN 'Mi' THEN 1048576
                   WHEN 'Gi' THEN 1073741824 WHEN 'Ti' THEN 1099511627776 WHEN 'Pi' THEN 1125899906842624 END END AS mem FROM run_requests
)
SELECT namespace, count(*) AS requests, coalesce(sum(cpu), 0) AS total_cpu, coalesce(sum(mem), 0) AS total_memory_bytes,
       count(*) FILTER (WHERE cpu IS NULL OR mem IS NULL) AS unparsable
FROM a GROUP BY namespace
