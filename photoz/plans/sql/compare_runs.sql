WITH last AS (
  SELECT run_id, model, metric, arg_max(value, step) AS value
  FROM run_metrics WHERE value IS NOT NULL GROUP BY run_id, model, metric
), named AS (
  SELECT DISTINCT r.run_id, r.base_run_id, l.model, l.metric
  FROM training_runs r JOIN last l ON l.run_id IN (r.run_id, r.base_run_id)
  WHERE r.base_run_id IS NOT NULL
)
SELECT n.run_id, n.base_run_id, n.model, n.metric, b.value AS base_value, v.value AS value,
       v.value - b.value AS delta, CASE WHEN v.value <> 0 THEN b.value / v.value END AS ratio
FROM named n
LEFT JOIN last v ON v.run_id = n.run_id AND v.model IS NOT DISTINCT FROM n.model AND v.metric IS NOT DISTINCT FROM n.metric
LEFT JOIN last b ON b.run_id = n.base_run_id AND b.model IS NOT DISTINCT FROM n.model AND b.metric IS NOT DISTINCT FROM n.metric
