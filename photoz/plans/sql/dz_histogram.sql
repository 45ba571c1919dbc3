-- 60 equal bins of dz over [-0.3, 0.3] per model, last bin closed, empty bins kept.
WITH long AS (
  SELECT objid, redshift, fold, 'HGB' AS model, pred_HGB AS pred FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'RF', pred_RF FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'MLP', pred_MLP FROM oof_predictions
), r AS (
  SELECT *, (pred - redshift) / (1 + redshift) AS dz, abs(pred - redshift) AS abs_err FROM long
), b AS (
  SELECT model, CASE WHEN dz = 0.3 THEN 59 ELSE CAST(floor((dz - (-0.3)) / (0.6 / 60)) AS INTEGER) END AS bin
  FROM r WHERE dz >= -0.3 AND dz <= 0.3
), c AS (SELECT model, bin, count(*) AS cnt FROM b GROUP BY model, bin),
t AS (SELECT model, sum(cnt) AS n_in FROM c GROUP BY model),
spine AS (SELECT model, unnest(range(0, 60)) AS bin FROM (SELECT DISTINCT model FROM r))
SELECT s.model, CAST(s.bin AS INTEGER) AS bin, -0.3 + s.bin * (0.6 / 60) AS lo, -0.3 + (s.bin + 1) * (0.6 / 60) AS hi,
       coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (t.n_in * (0.6 / 60)) AS density
FROM spine s LEFT JOIN c USING (model, bin) LEFT JOIN t USING (model)
