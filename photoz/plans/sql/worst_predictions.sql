-- The 20 objects with the largest |dz| per model, ranked from 1 (ties by objid).
WITH long AS (
  SELECT objid, redshift, 'HGB' AS model, pred_HGB AS pred FROM oof_predictions
  UNION ALL SELECT objid, redshift, 'RF', pred_RF FROM oof_predictions
  UNION ALL SELECT objid, redshift, 'MLP', pred_MLP FROM oof_predictions
), r AS (
  SELECT *, (pred - redshift) / (1 + redshift) AS dz FROM long
), ranked AS (
  SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY abs(dz) DESC, objid) AS INTEGER) AS rank,
         objid, redshift, pred, dz
  FROM r
)
SELECT * FROM ranked WHERE rank <= 20
