-- One row per (object, model) from the wide out-of-fold table.
WITH long AS (
  SELECT objid, redshift, fold, 'HGB' AS model, pred_HGB AS pred FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'RF', pred_RF FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'MLP', pred_MLP FROM oof_predictions
), r AS (
  SELECT *, (pred - redshift) / (1 + redshift) AS dz, abs(pred - redshift) AS abs_err FROM long
)
SELECT objid, model, redshift, fold, pred FROM long
