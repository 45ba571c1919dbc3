-- Weighted mixture mean in log1p(z) space and the redshift it maps to.
WITH m AS (
  SELECT DISTINCT ON (request_id, head) request_id, head, CAST(raw AS DOUBLE[]) AS r FROM mixture_outputs
), s AS (
  SELECT request_id, head, r[1] * r[6] + r[2] * r[7] + r[3] * r[8] + r[4] * r[9] + r[5] * r[10] AS log_mean FROM m
)
SELECT request_id, head, log_mean, exp(log_mean) - 1 AS z_mean FROM s
