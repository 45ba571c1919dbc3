-- Metrics per model on all rows, on normal objects and on the hard set.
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
), m AS (
  SELECT model, segment, median(dz) AS bias FROM seg GROUP BY model, segment
)
SELECT s.model, s.segment, count(*) AS n, avg(s.abs_err) AS mae,
       1.4826 * median(abs(s.dz - m.bias)) AS sigma_mad, any_value(m.bias) AS bias,
       count(*) FILTER (WHERE abs(s.dz) > 0.05) AS n_outliers,
       count(*) FILTER (WHERE abs(s.dz) > 0.05) / count(*) AS outlier_rate
FROM seg s JOIN m USING (model, segment) GROUP BY s.model, s.segment
