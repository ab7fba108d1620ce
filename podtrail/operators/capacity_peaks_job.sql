-- Reference result of capacity_peaks_job in DuckDB SQL over the telemetry tables.
WITH done AS (
  SELECT run_id, min(observed_at) AS finished_at FROM pod_observations WHERE phase IN ('Failed', 'Succeeded') GROUP BY run_id
), held AS (
  SELECT l.*, created_at AS t0, least(coalesce(deleted_at, last_seen_at), finished_at) AS t1,
         CASE WHEN regexp_full_match(trim(cpu_request, ' '), '([0-9]+(\.[0-9]*)?|\.[0-9]+)(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)?')
            THEN CAST(regexp_extract(trim(cpu_request, ' '), '^([0-9]+(\.[0-9]*)?|\.[0-9]+)', 1) AS DOUBLE) *
                 CASE regexp_extract(trim(cpu_request, ' '), '(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)$', 1)
                   WHEN '' THEN 1 WHEN 'm' THEN 0.001 WHEN 'k' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'G' THEN 1e9
                   WHEN 'T' THEN 1e12 WHEN 'P' THEN 1e15 WHEN 'Ki' THEN 1024 WHEN 'Mi' THEN 1048576
                   WHEN 'Gi' THEN 1073741824 WHEN 'Ti' THEN 1099511627776 WHEN 'Pi' THEN 1125899906842624 END END AS cores,
         CASE WHEN regexp_full_match(trim(memory_request, ' '), '([0-9]+(\.[0-9]*)?|\.[0-9]+)(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)?')
            THEN CAST(regexp_extract(trim(memory_request, ' '), '^([0-9]+(\.[0-9]*)?|\.[0-9]+)', 1) AS DOUBLE) *
                 CASE regexp_extract(trim(memory_request, ' '), '(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)$', 1)
                   WHEN '' THEN 1 WHEN 'm' THEN 0.001 WHEN 'k' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'G' THEN 1e9
                   WHEN 'T' THEN 1e12 WHEN 'P' THEN 1e15 WHEN 'Ki' THEN 1024 WHEN 'Mi' THEN 1048576
                   WHEN 'Gi' THEN 1073741824 WHEN 'Ti' THEN 1099511627776 WHEN 'Pi' THEN 1125899906842624 END END / 1073741824 AS gib
  FROM pod_lifetimes l LEFT JOIN done USING (run_id)
), cut AS (
  SELECT h.*, CAST(d AS DATE) AS day, greatest(t0, d) AS a, least(t1, d + INTERVAL 1 DAY) AS b
  FROM held h, unnest(generate_series(date_trunc('day', t0), t1, INTERVAL 1 DAY)) AS s(d)
  WHERE t0 < t1 AND greatest(t0, d) < least(t1, d + INTERVAL 1 DAY)
), steps AS (
  SELECT day, namespace, a AS t, 1 AS n, CAST(coalesce(cores, 0) AS DECIMAL(30, 6)) AS c, CAST(coalesce(gib * 1073741824, 0) AS DECIMAL(30, 6)) AS m FROM cut
  UNION ALL
  SELECT day, namespace, b, -1, -CAST(coalesce(cores, 0) AS DECIMAL(30, 6)), -CAST(coalesce(gib * 1073741824, 0) AS DECIMAL(30, 6)) FROM cut
), both_kinds AS (
  SELECT * FROM steps UNION ALL SELECT day, NULL, t, n, c, m FROM steps
), moments AS (
  SELECT day, namespace, t, sum(n) AS n, sum(c) AS c, sum(m) AS m FROM both_kinds GROUP BY 1, 2, 3
), sums AS (
  SELECT day, namespace, t, sum(n) OVER w AS n, sum(c) OVER w AS c, sum(m) OVER w AS m
  FROM moments WINDOW w AS (PARTITION BY day, namespace ORDER BY t)
), top AS (
  SELECT day, namespace, max(c) AS c, max(m) AS m FROM sums WHERE n > 0 GROUP BY 1, 2
)
SELECT s.day, s.namespace, CAST(top.c AS DOUBLE) AS peak_cores, min(s.t) FILTER (WHERE s.c = top.c) AS cores_at,
       CAST(top.m AS DOUBLE) / 1073741824 AS peak_memory_gib, min(s.t) FILTER (WHERE s.m = top.m) AS memory_at
FROM sums s JOIN top ON top.day = s.day AND top.namespace IS NOT DISTINCT FROM s.namespace
WHERE s.n > 0 GROUP BY s.day, s.namespace, top.c, top.m
