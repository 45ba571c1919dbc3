-- Each model's outliers that are on the stored hard list.
WITH long AS (
  SELECT objid, redshift, fold, 'HGB' AS model, pred_HGB AS pred FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'RF', pred_RF FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'MLP', pred_MLP FROM oof_predictions
), r AS (
  SELECT *, (pred - redshift) / (1 + redshift) AS dz, abs(pred - redshift) AS abs_err FROM long
), listed AS (SELECT DISTINCT objid FROM hard_ids)
SELECT model, count(*) FILTER (WHERE abs(dz) > 0.05) AS n_outliers,
       count(*) FILTER (WHERE abs(dz) > 0.05 AND l.objid IS NOT NULL) AS n_in_hard,
       CASE WHEN count(*) FILTER (WHERE abs(dz) > 0.05) > 0 THEN
         100.0 * count(*) FILTER (WHERE abs(dz) > 0.05 AND l.objid IS NOT NULL)
               / count(*) FILTER (WHERE abs(dz) > 0.05) END AS pct_in_hard
FROM r LEFT JOIN listed l USING (objid) GROUP BY model
