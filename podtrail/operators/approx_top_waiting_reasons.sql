-- Reference result of approx_top_waiting_reasons in DuckDB SQL over the telemetry tables.
WITH s AS (
  SELECT obs_id, namespace, unnest(coalesce(container_statuses, [])).state.waiting.reason AS reason FROM pod_observations
  UNION ALL
  SELECT obs_id, namespace, unnest(coalesce(init_container_statuses, [])).state.waiting.reason AS reason FROM pod_observations
), c AS (
  SELECT namespace, reason, count(DISTINCT obs_id) AS hits FROM s WHERE reason IS NOT NULL GROUP BY 1, 2
)
SELECT namespace, reason, hits FROM c
QUALIFY row_number() OVER (PARTITION BY namespace ORDER BY hits DESC, reason) <= 10
