-- Reference result of usage_by_team_job in DuckDB SQL over the telemetry tables.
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
)
SELECT c.day, coalesce(c.labels['team'], d.labels['team']) AS team, count(*) AS pods,
       coalesce(sum(cores * (epoch_us(b) - epoch_us(a)) / 3.6e9), 0) AS core_hours,
       coalesce(sum(gib * (epoch_us(b) - epoch_us(a)) / 3.6e9), 0) AS memory_gib_hours,
       count(*) FILTER (WHERE cores IS NULL OR gib IS NULL) AS unpriced
FROM cut c LEFT JOIN pod_lifetimes d ON d.run_id = c.driver_run_id GROUP BY 1, 2
