-- Reference result of duplicate_requests in DuckDB SQL over the telemetry tables.
WITH lab AS (
  SELECT q.*,
         map_concat(MAP {'application_name': q.application_name, 'namespace': q.namespace, 'spark-role': 'driver'},
                    coalesce(q.user_labels, MAP([]::VARCHAR[], []::VARCHAR[]))) AS labels0
  FROM run_requests q
), fp AS (
  SELECT *,
         substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8')
                     || encode(array_to_string(list_transform(list_sort(map_entries(labels0)), lambda e: e.key || '-' || e.value), ''))), 1, 8) AS fingerprint,
         array_to_string(list_transform(list_sort(map_entries(labels0)), lambda e: e.key || '=' || e.value), ',') AS label_set
  FROM lab
), fl AS (
  SELECT *, map_concat(labels0, MAP {'deterministic_pod_id': fingerprint}) AS labels,
         array_to_string(list_transform(list_sort(map_entries(map_concat(labels0, MAP {'deterministic_pod_id': fingerprint}))),
                                        lambda e: e.key || '=' || e.value), ',') AS selector
  FROM fp
), mp AS (
  SELECT fl.request_id, p.run_id, p.name
  FROM fl JOIN pods p ON p.namespace = fl.namespace AND p.labels['deterministic_pod_id'] = fl.fingerprint
  WHERE len(list_filter(map_entries(fl.labels), lambda e: p.labels[e.key] IS DISTINCT FROM e.value)) = 0
), plan AS (
  SELECT fl.request_id, fl.fingerprint, fl.selector, count(mp.run_id) AS n_matches,
         CASE count(mp.run_id) WHEN 0 THEN 'CREATE' WHEN 1 THEN 'ATTACH' ELSE 'AMBIGUOUS' END AS action,
         CASE WHEN count(mp.run_id) = 1 THEN min(mp.name) END AS pod_name,
         CASE WHEN count(mp.run_id) = 1 THEN min(mp.run_id) END AS attached_run_id
  FROM fl LEFT JOIN mp USING (request_id) GROUP BY fl.request_id, fl.fingerprint, fl.selector
)
SELECT namespace, selector, count(*) AS requests, min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at
FROM fl GROUP BY 1, 2 HAVING count(*) >= 2
