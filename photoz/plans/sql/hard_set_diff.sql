-- Ids in exactly one of the rebuilt hard set and the stored list.
WITH long AS (
  SELECT objid, redshift, fold, 'HGB' AS model, pred_HGB AS pred FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'RF', pred_RF FROM oof_predictions
  UNION ALL SELECT objid, redshift, fold, 'MLP', pred_MLP FROM oof_predictions
), r AS (
  SELECT *, (pred - redshift) / (1 + redshift) AS dz, abs(pred - redshift) AS abs_err FROM long
), rebuilt AS (
  SELECT objid FROM r GROUP BY objid HAVING count(*) FILTER (WHERE abs(dz) > 0.05) = 3
), stored AS (SELECT DISTINCT objid FROM hard_ids WHERE objid IS NOT NULL),
d AS (
  SELECT objid, 'rebuilt_only' AS side FROM rebuilt WHERE objid NOT IN (SELECT objid FROM stored)
  UNION ALL
  SELECT objid, 'stored_only' FROM stored WHERE objid NOT IN (SELECT objid FROM rebuilt)
)
SELECT d.objid, d.side, d.objid IN (SELECT objid FROM oof_predictions) AS in_oof FROM d
