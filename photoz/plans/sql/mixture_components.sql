-- One row per mixture component: weight, mean, width, its redshift and whether it is the heaviest (first on ties).
WITH m AS (
  SELECT DISTINCT ON (request_id, head) request_id, head, CAST(raw AS DOUBLE[]) AS r FROM mixture_outputs
), t AS (
  SELECT request_id, head, r, list_position(r[1:5], list_max(r[1:5])) - 1 AS top FROM m
)
SELECT request_id, head, CAST(k AS INTEGER) AS component, r[k + 1] AS weight, r[k + 6] AS mu, r[k + 11] AS sigma,
       exp(r[k + 6]) - 1 AS z, k = top AS is_top
FROM t, range(0, 5) AS ks(k)
