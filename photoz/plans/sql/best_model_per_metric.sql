-- Lowest value of each metric and the model holding it (ties to HGB, RF, MLP order).
WITH long AS (
  SELECT objid, redshift, fold, 'HGB' AS model, pred_HGB AS pred FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'RF', pred_RF FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'MLP', pred_MLP FROM oof_predictions
), r AS (
  SELECT *, (pred - redshift) / (1 + redshift) AS dz, abs(pred - redshift) AS abs_err FROM long
), m AS (
  SELECT model, median(dz) AS bias FROM r GROUP BY model
), mm AS (
  SELECT r.model, avg(r.abs_err) AS mae, 1.4826 * median(abs(r.dz - m.bias)) AS sigma_mad,
         abs(any_value(m.bias)) AS abs_bias,
         count(*) FILTER (WHERE abs(r.dz) > 0.05) / count(*) AS outlier_rate
  FROM r JOIN m USING (model) GROUP BY r.model
), l AS (
  SELECT model, 'mae' AS metric, mae AS value FROM mm
  UNION ALL SELECT model, 'sigma_mad', sigma_mad FROM mm
  UNION ALL SELECT model, 'outlier_rate', outlier_rate FROM mm
  UNION ALL SELECT model, 'abs_bias', abs_bias FROM mm
)
SELECT metric, arg_min(model, (value, list_position(['HGB', 'RF', 'MLP'], model))) AS model, min(value) AS value
FROM l GROUP BY metric
