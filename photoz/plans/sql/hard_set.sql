-- Objects that are outliers for all three models.
WITH long AS (
  SELECT objid, redshift, fold, 'HGB' AS model, pred_HGB AS pred FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'RF', pred_RF FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'MLP', pred_MLP FROM oof_predictions
), r AS (
  SELECT *, (pred - redshift) / (1 + redshift) AS dz, abs(pred - redshift) AS abs_err FROM long
)
SELECT objid, any_value(redshift) AS redshift, avg(dz) AS mean_dz,
       CASE WHEN bool_and(dz > 0) THEN 'high' WHEN bool_and(dz < 0) THEN 'low' ELSE 'mixed' END AS sign
FROM r GROUP BY objid HAVING count(*) FILTER (WHERE abs(dz) > 0.05) = 3
