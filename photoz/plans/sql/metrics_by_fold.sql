-- Metrics per (model, fold) and the per-model mean over folds as fold -1.
WITH long AS (
  SELECT objid, redshift, fold, 'HGB' AS model, pred_HGB AS pred FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'RF', pred_RF FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'MLP', pred_MLP FROM oof_predictions
), r AS (
  SELECT *, (pred - redshift) / (1 + redshift) AS dz, abs(pred - redshift) AS abs_err FROM long
), m AS (
  SELECT model, fold, median(dz) AS bias FROM r GROUP BY model, fold
), f AS (
  SELECT r.model, r.fold, count(*) AS n, avg(r.abs_err) AS mae,
         1.4826 * median(abs(r.dz - m.bias)) AS sigma_mad, any_value(m.bias) AS bias,
         count(*) FILTER (WHERE abs(r.dz) > 0.05) AS n_outliers,
         count(*) FILTER (WHERE abs(r.dz) > 0.05) / count(*) AS outlier_rate
  FROM r JOIN m USING (model, fold) GROUP BY r.model, r.fold
)
SELECT model, fold, n, mae, sigma_mad, bias, n_outliers, outlier_rate, NULL::DOUBLE AS sigma_mad_sd FROM f
UNION ALL
SELECT model, -1, CAST(round(avg(n)) AS BIGINT), avg(mae), avg(sigma_mad), avg(bias),
       CAST(round(avg(n_outliers)) AS BIGINT), avg(outlier_rate), stddev_samp(sigma_mad)
FROM f GROUP BY model
