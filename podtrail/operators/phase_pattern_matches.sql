WITH readings AS (SELECT DISTINCT run_id, obs_id, observed_at, phase FROM pod_observations),
numbered AS (
  SELECT *, row_number() OVER w AS place, lead(observed_at) OVER w AS following
  FROM readings WINDOW w AS (PARTITION BY run_id ORDER BY observed_at, obs_id)),
ends AS (
  SELECT *, lag(phase) OVER w AS phase_before, lag(place) OVER w AS place_before, lag(following) OVER w AS lost_at
  FROM numbered WHERE phase IN ('Running', 'Failed', 'Succeeded') WINDOW w AS (PARTITION BY run_id ORDER BY place))
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY place) AS occurrence,
  lost_at, observed_at AS back_at, place - place_before - 1 AS readings
FROM ends WHERE phase = 'Running' AND phase_before = 'Running' AND place > place_before + 1
