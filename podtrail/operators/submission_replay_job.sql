-- Reference result of submission_replay_job in DuckDB SQL over the telemetry tables.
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
  SELECT fl.request_id, p.run_id
  FROM fl JOIN pod_lifetimes p ON p.namespace = fl.namespace AND p.labels['deterministic_pod_id'] = fl.fingerprint
                              AND p.created_at <= fl.submitted_at AND fl.submitted_at < coalesce(p.deleted_at, p.last_seen_at)
  WHERE len(list_filter(map_entries(fl.labels), lambda e: p.labels[e.key] IS DISTINCT FROM e.value)) = 0
), n AS (
  SELECT fl.request_id, fl.submitted_at, count(mp.run_id) AS n_matches, CASE WHEN count(mp.run_id) = 1 THEN min(mp.run_id) END AS run_id
  FROM fl LEFT JOIN mp USING (request_id) GROUP BY fl.request_id, fl.submitted_at
), seen AS (
  SELECT n.request_id, arg_max(struct_pack(p := o.phase), struct_pack(a := o.observed_at, b := o.obs_id)).p AS phase_then,
         coalesce(bool_or(o.phase IN ('Failed', 'Succeeded')), false) AS stale
  FROM n JOIN pod_observations o ON o.run_id = n.run_id AND o.observed_at <= n.submitted_at GROUP BY n.request_id
)
SELECT n.request_id, n.n_matches, CASE n.n_matches WHEN 0 THEN 'CREATE' WHEN 1 THEN 'ATTACH' ELSE 'AMBIGUOUS' END AS action, n.run_id,
       seen.phase_then, CASE WHEN n.run_id IS NOT NULL THEN coalesce(seen.stale, false) END AS stale
FROM n LEFT JOIN seen USING (request_id)
