-- Median error and shares of large negative and positive errors per model and segment.
WITH long AS (
  SELECT objid, redshift, fold, 'HGB' AS model, pred_HGB AS pred FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'RF', pred_RF FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'MLP', pred_MLP FROM oof_predictions
), r AS (
  SELECT *, (pred - redshift) / (1 + redshift) AS dz, abs(pred - redshift) AS abs_err FROM long
), hard AS (
  SELECT objid FROM r GROUP BY objid HAVING count(*) FILTER (WHERE abs(dz) > 0.05) = 3
), seg AS (
  SELECT r.*, 'all' AS segment FROM r
  UNION ALL
  SELECT r.*, CASE WHEN h.objid IS NOT NULL THEN 'hard' ELSE 'normal' END FROM r LEFT JOIN hard h USING (objid)
)
SELECT model, segment, count(*) AS n, median(dz) AS median_dz,
       avg(CASE WHEN dz < -0.05 THEN 1.0 ELSE 0.0 END) AS share_low,
       avg(CASE WHEN dz > 0.05 THEN 1.0 ELSE 0.0 END) AS share_high
FROM seg GROUP BY model, segment
