-- Median of key columns for hard and normal galaxies (with stored predictions) and their ratio.
WITH p AS (
  SELECT * EXCLUDE (clean) FROM photo_obj WHERE clean = 1
  QUALIFY row_number() OVER (PARTITION BY objid) = 1
), s AS (
  SELECT * FROM spec_obj
  WHERE class = 'GALAXY' AND zWarning = 0 AND z BETWEEN 0.02 AND 0.35 AND bestObjID <> 0
  QUALIFY row_number() OVER (PARTITION BY bestObjID ORDER BY specObjID) = 1
), sel AS (
  SELECT p.*, s.specObjID, s.z AS redshift, s.zErr, s.zWarning, s.class, s.subClass, s.plate, s.mjd, s.fiberID
  FROM p JOIN s ON s.bestObjID = p.objid
), catalog AS (
  SELECT row_number() OVER (ORDER BY run, camcol, field, objid) - 1 AS idx, sel.*,
         row_number() OVER (ORDER BY md5('42:' || CAST(objid AS VARCHAR)), objid) - 1 AS perm
  FROM sel
), pop AS (
  SELECT c.*, abs((o.pred_HGB - o.redshift) / (1 + o.redshift)) > 0.05 AND abs((o.pred_RF - o.redshift) / (1 + o.redshift)) > 0.05 AND abs((o.pred_MLP - o.redshift) / (1 + o.redshift)) > 0.05 AS hard
  FROM catalog c JOIN oof_predictions o USING (objid)
), long AS (
  SELECT 'dered_r' AS "column", hard, CAST(dered_r AS DOUBLE) AS v FROM pop
  UNION ALL SELECT 'modelMagErr_r' AS "column", hard, CAST(modelMagErr_r AS DOUBLE) AS v FROM pop
  UNION ALL SELECT 'petroR50_r' AS "column", hard, CAST(petroR50_r AS DOUBLE) AS v FROM pop
  UNION ALL SELECT 'redshift' AS "column", hard, CAST(redshift AS DOUBLE) AS v FROM pop
), med AS (
  SELECT "column", hard, median(v) AS m FROM long WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL
), names("column") AS (VALUES ('dered_r'), ('modelMagErr_r'), ('petroR50_r'), ('redshift'))
SELECT n."column", max(m) FILTER (WHERE hard) AS median_hard, max(m) FILTER (WHERE NOT hard) AS median_normal,
       CASE WHEN max(m) FILTER (WHERE NOT hard) <> 0 THEN max(m) FILTER (WHERE hard) / max(m) FILTER (WHERE NOT hard) END AS ratio
FROM names n LEFT JOIN med USING ("column") GROUP BY n."column"
