-- Per request: each head's outputs averaged, softmaxed into weights and reduced to a weighted mean;
-- the heads blended by their largest weight.
WITH g AS (
  SELECT request_id, head, avg(CAST(raw[1] AS DOUBLE)) AS r1, avg(CAST(raw[2] AS DOUBLE)) AS r2, avg(CAST(raw[3] AS DOUBLE)) AS r3, avg(CAST(raw[4] AS DOUBLE)) AS r4, avg(CAST(raw[5] AS DOUBLE)) AS r5, avg(CAST(raw[6] AS DOUBLE)) AS r6, avg(CAST(raw[7] AS DOUBLE)) AS r7, avg(CAST(raw[8] AS DOUBLE)) AS r8, avg(CAST(raw[9] AS DOUBLE)) AS r9, avg(CAST(raw[10] AS DOUBLE)) AS r10, avg(CAST(raw[11] AS DOUBLE)) AS r11, avg(CAST(raw[12] AS DOUBLE)) AS r12, avg(CAST(raw[13] AS DOUBLE)) AS r13, avg(CAST(raw[14] AS DOUBLE)) AS r14, avg(CAST(raw[15] AS DOUBLE)) AS r15
  FROM mixture_outputs GROUP BY request_id, head
), a AS (
  SELECT request_id, head, [r1, r2, r3, r4, r5, r6, r7, r8, r9, r10, r11, r12, r13, r14, r15] AS r FROM g
), s AS (
  SELECT request_id, head, r, list_max(r[1:5]) AS mx FROM a
), w AS (
  SELECT request_id, head, r,
         [exp(r[i] - mx) / (exp(r[1] - mx) + exp(r[2] - mx) + exp(r[3] - mx) + exp(r[4] - mx) + exp(r[5] - mx))
          FOR i IN range(1, 6)] AS p
  FROM s
), h AS (
  SELECT request_id, list_max(p) AS c,
         p[1] * r[6] + p[2] * r[7] + p[3] * r[8] + p[4] * r[9] + p[5] * r[10] AS m
  FROM w
)
SELECT request_id, CAST(count(*) AS INTEGER) AS n_heads, sum(c * m) / (sum(c) + 1e-8) AS blended
FROM h GROUP BY request_id
