-- Mean negative log-likelihood of log1p(known redshift) per head, with a max-shifted log-sum-exp.
WITH m AS (
  SELECT DISTINCT ON (request_id, head) request_id, head, CAST(raw AS DOUBLE[]) AS r, ln(1 + redshift) AS y
  FROM mixture_outputs WHERE redshift IS NOT NULL
), t AS (
  SELECT m.request_id, m.head, k,
         ln(r[k] + 1e-8) - 0.5 * ln(2 * 3.14159265358979 * r[10 + k] * r[10 + k] + 1e-8)
           - 0.5 * pow((y - r[5 + k]) / (r[10 + k] + 1e-8), 2) AS lp
  FROM m, range(1, 6) AS ks(k)
), per AS (
  SELECT request_id, head, max(lp) AS mx FROM t GROUP BY ALL
), lse AS (
  SELECT t.request_id, t.head, -(per.mx + ln(sum(exp(t.lp - per.mx)))) AS nll
  FROM t JOIN per USING (request_id, head) GROUP BY t.request_id, t.head, per.mx
)
SELECT head, count(*) AS n, avg(nll) AS mean_nll FROM lse GROUP BY head
