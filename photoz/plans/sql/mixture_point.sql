-- Heaviest component (first on ties) of each (request, head) mixture: its redshift and one-sigma range.
WITH m AS (
  SELECT DISTINCT ON (request_id, head) request_id, head, CAST(raw AS DOUBLE[]) AS r FROM mixture_outputs
), k AS (
  SELECT request_id, head, r, list_position(r[1:5], list_max(r[1:5])) AS pos FROM m
)
SELECT request_id, head, CAST(pos - 1 AS INTEGER) AS component,
       exp(r[5 + pos]) - 1 AS z, exp(r[5 + pos] - r[10 + pos]) - 1 AS z_lo, exp(r[5 + pos] + r[10 + pos]) - 1 AS z_hi
FROM k
