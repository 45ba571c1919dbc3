-- Pooled photo-z metrics per model.
WITH long AS (
  SELECT objid, redshift, fold, 'HGB' AS model, pred_HGB AS pred FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'RF', pred_RF FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'MLP', pred_MLP FROM oof_predictions
), r AS (
  SELECT *, (pred - redshift) / (1 + redshift) AS dz, abs(pred - redshift) AS abs_err FROM long
), m AS (
  SELECT model, median(dz) AS bias FROM r GROUP BY model
)
SELECT r.model, count(*) AS n, avg(r.abs_err) AS mae,
       1.4826 * median(abs(r.dz - m.bias)) AS sigma_mad, any_value(m.bias) AS bias,
       count(*) FILTER (WHERE abs(r.dz) > 0.05) AS n_outliers,
       count(*) FILTER (WHERE abs(r.dz) > 0.05) / count(*) AS outlier_rate
FROM r JOIN m USING (model) GROUP BY r.model
