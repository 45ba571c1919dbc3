-- Standardised mean difference (hard minus normal, over the normal sample std) per numeric catalog column, ranked by |smd|.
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
  SELECT 'ra' AS "column", avg((CASE WHEN isnan(CAST(ra AS DOUBLE)) THEN NULL ELSE CAST(ra AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(ra AS DOUBLE)) THEN NULL ELSE CAST(ra AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(ra AS DOUBLE)) THEN NULL ELSE CAST(ra AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(ra AS DOUBLE)) THEN NULL ELSE CAST(ra AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(ra AS DOUBLE)) THEN NULL ELSE CAST(ra AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'dec' AS "column", avg((CASE WHEN isnan(CAST(dec AS DOUBLE)) THEN NULL ELSE CAST(dec AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(dec AS DOUBLE)) THEN NULL ELSE CAST(dec AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(dec AS DOUBLE)) THEN NULL ELSE CAST(dec AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(dec AS DOUBLE)) THEN NULL ELSE CAST(dec AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(dec AS DOUBLE)) THEN NULL ELSE CAST(dec AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'run' AS "column", avg((CASE WHEN isnan(CAST(run AS DOUBLE)) THEN NULL ELSE CAST(run AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(run AS DOUBLE)) THEN NULL ELSE CAST(run AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(run AS DOUBLE)) THEN NULL ELSE CAST(run AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(run AS DOUBLE)) THEN NULL ELSE CAST(run AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(run AS DOUBLE)) THEN NULL ELSE CAST(run AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'rerun' AS "column", avg((CASE WHEN isnan(CAST(rerun AS DOUBLE)) THEN NULL ELSE CAST(rerun AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(rerun AS DOUBLE)) THEN NULL ELSE CAST(rerun AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(rerun AS DOUBLE)) THEN NULL ELSE CAST(rerun AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(rerun AS DOUBLE)) THEN NULL ELSE CAST(rerun AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(rerun AS DOUBLE)) THEN NULL ELSE CAST(rerun AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'camcol' AS "column", avg((CASE WHEN isnan(CAST(camcol AS DOUBLE)) THEN NULL ELSE CAST(camcol AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(camcol AS DOUBLE)) THEN NULL ELSE CAST(camcol AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(camcol AS DOUBLE)) THEN NULL ELSE CAST(camcol AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(camcol AS DOUBLE)) THEN NULL ELSE CAST(camcol AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(camcol AS DOUBLE)) THEN NULL ELSE CAST(camcol AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'field' AS "column", avg((CASE WHEN isnan(CAST(field AS DOUBLE)) THEN NULL ELSE CAST(field AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(field AS DOUBLE)) THEN NULL ELSE CAST(field AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(field AS DOUBLE)) THEN NULL ELSE CAST(field AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(field AS DOUBLE)) THEN NULL ELSE CAST(field AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(field AS DOUBLE)) THEN NULL ELSE CAST(field AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'modelMag_u' AS "column", avg((CASE WHEN isnan(CAST(modelMag_u AS DOUBLE)) THEN NULL ELSE CAST(modelMag_u AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(modelMag_u AS DOUBLE)) THEN NULL ELSE CAST(modelMag_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(modelMag_u AS DOUBLE)) THEN NULL ELSE CAST(modelMag_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(modelMag_u AS DOUBLE)) THEN NULL ELSE CAST(modelMag_u AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(modelMag_u AS DOUBLE)) THEN NULL ELSE CAST(modelMag_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'modelMag_g' AS "column", avg((CASE WHEN isnan(CAST(modelMag_g AS DOUBLE)) THEN NULL ELSE CAST(modelMag_g AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(modelMag_g AS DOUBLE)) THEN NULL ELSE CAST(modelMag_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(modelMag_g AS DOUBLE)) THEN NULL ELSE CAST(modelMag_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(modelMag_g AS DOUBLE)) THEN NULL ELSE CAST(modelMag_g AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(modelMag_g AS DOUBLE)) THEN NULL ELSE CAST(modelMag_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'modelMag_r' AS "column", avg((CASE WHEN isnan(CAST(modelMag_r AS DOUBLE)) THEN NULL ELSE CAST(modelMag_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(modelMag_r AS DOUBLE)) THEN NULL ELSE CAST(modelMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(modelMag_r AS DOUBLE)) THEN NULL ELSE CAST(modelMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(modelMag_r AS DOUBLE)) THEN NULL ELSE CAST(modelMag_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(modelMag_r AS DOUBLE)) THEN NULL ELSE CAST(modelMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'modelMag_i' AS "column", avg((CASE WHEN isnan(CAST(modelMag_i AS DOUBLE)) THEN NULL ELSE CAST(modelMag_i AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(modelMag_i AS DOUBLE)) THEN NULL ELSE CAST(modelMag_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(modelMag_i AS DOUBLE)) THEN NULL ELSE CAST(modelMag_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(modelMag_i AS DOUBLE)) THEN NULL ELSE CAST(modelMag_i AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(modelMag_i AS DOUBLE)) THEN NULL ELSE CAST(modelMag_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'modelMag_z' AS "column", avg((CASE WHEN isnan(CAST(modelMag_z AS DOUBLE)) THEN NULL ELSE CAST(modelMag_z AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(modelMag_z AS DOUBLE)) THEN NULL ELSE CAST(modelMag_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(modelMag_z AS DOUBLE)) THEN NULL ELSE CAST(modelMag_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(modelMag_z AS DOUBLE)) THEN NULL ELSE CAST(modelMag_z AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(modelMag_z AS DOUBLE)) THEN NULL ELSE CAST(modelMag_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'modelMagErr_u' AS "column", avg((CASE WHEN isnan(CAST(modelMagErr_u AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_u AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(modelMagErr_u AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(modelMagErr_u AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(modelMagErr_u AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_u AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(modelMagErr_u AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'modelMagErr_g' AS "column", avg((CASE WHEN isnan(CAST(modelMagErr_g AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_g AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(modelMagErr_g AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(modelMagErr_g AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(modelMagErr_g AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_g AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(modelMagErr_g AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'modelMagErr_r' AS "column", avg((CASE WHEN isnan(CAST(modelMagErr_r AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(modelMagErr_r AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(modelMagErr_r AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(modelMagErr_r AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(modelMagErr_r AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'modelMagErr_i' AS "column", avg((CASE WHEN isnan(CAST(modelMagErr_i AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_i AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(modelMagErr_i AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(modelMagErr_i AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(modelMagErr_i AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_i AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(modelMagErr_i AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'modelMagErr_z' AS "column", avg((CASE WHEN isnan(CAST(modelMagErr_z AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_z AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(modelMagErr_z AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(modelMagErr_z AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(modelMagErr_z AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_z AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(modelMagErr_z AS DOUBLE)) THEN NULL ELSE CAST(modelMagErr_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'cModelMag_u' AS "column", avg((CASE WHEN isnan(CAST(cModelMag_u AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_u AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(cModelMag_u AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(cModelMag_u AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(cModelMag_u AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_u AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(cModelMag_u AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'cModelMag_g' AS "column", avg((CASE WHEN isnan(CAST(cModelMag_g AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_g AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(cModelMag_g AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(cModelMag_g AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(cModelMag_g AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_g AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(cModelMag_g AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'cModelMag_r' AS "column", avg((CASE WHEN isnan(CAST(cModelMag_r AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(cModelMag_r AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(cModelMag_r AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(cModelMag_r AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(cModelMag_r AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'cModelMag_i' AS "column", avg((CASE WHEN isnan(CAST(cModelMag_i AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_i AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(cModelMag_i AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(cModelMag_i AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(cModelMag_i AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_i AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(cModelMag_i AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'cModelMag_z' AS "column", avg((CASE WHEN isnan(CAST(cModelMag_z AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_z AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(cModelMag_z AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(cModelMag_z AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(cModelMag_z AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_z AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(cModelMag_z AS DOUBLE)) THEN NULL ELSE CAST(cModelMag_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'psfMag_u' AS "column", avg((CASE WHEN isnan(CAST(psfMag_u AS DOUBLE)) THEN NULL ELSE CAST(psfMag_u AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(psfMag_u AS DOUBLE)) THEN NULL ELSE CAST(psfMag_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(psfMag_u AS DOUBLE)) THEN NULL ELSE CAST(psfMag_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(psfMag_u AS DOUBLE)) THEN NULL ELSE CAST(psfMag_u AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(psfMag_u AS DOUBLE)) THEN NULL ELSE CAST(psfMag_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'psfMag_g' AS "column", avg((CASE WHEN isnan(CAST(psfMag_g AS DOUBLE)) THEN NULL ELSE CAST(psfMag_g AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(psfMag_g AS DOUBLE)) THEN NULL ELSE CAST(psfMag_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(psfMag_g AS DOUBLE)) THEN NULL ELSE CAST(psfMag_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(psfMag_g AS DOUBLE)) THEN NULL ELSE CAST(psfMag_g AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(psfMag_g AS DOUBLE)) THEN NULL ELSE CAST(psfMag_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'psfMag_r' AS "column", avg((CASE WHEN isnan(CAST(psfMag_r AS DOUBLE)) THEN NULL ELSE CAST(psfMag_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(psfMag_r AS DOUBLE)) THEN NULL ELSE CAST(psfMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(psfMag_r AS DOUBLE)) THEN NULL ELSE CAST(psfMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(psfMag_r AS DOUBLE)) THEN NULL ELSE CAST(psfMag_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(psfMag_r AS DOUBLE)) THEN NULL ELSE CAST(psfMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'psfMag_i' AS "column", avg((CASE WHEN isnan(CAST(psfMag_i AS DOUBLE)) THEN NULL ELSE CAST(psfMag_i AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(psfMag_i AS DOUBLE)) THEN NULL ELSE CAST(psfMag_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(psfMag_i AS DOUBLE)) THEN NULL ELSE CAST(psfMag_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(psfMag_i AS DOUBLE)) THEN NULL ELSE CAST(psfMag_i AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(psfMag_i AS DOUBLE)) THEN NULL ELSE CAST(psfMag_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'psfMag_z' AS "column", avg((CASE WHEN isnan(CAST(psfMag_z AS DOUBLE)) THEN NULL ELSE CAST(psfMag_z AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(psfMag_z AS DOUBLE)) THEN NULL ELSE CAST(psfMag_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(psfMag_z AS DOUBLE)) THEN NULL ELSE CAST(psfMag_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(psfMag_z AS DOUBLE)) THEN NULL ELSE CAST(psfMag_z AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(psfMag_z AS DOUBLE)) THEN NULL ELSE CAST(psfMag_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'dered_u' AS "column", avg((CASE WHEN isnan(CAST(dered_u AS DOUBLE)) THEN NULL ELSE CAST(dered_u AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(dered_u AS DOUBLE)) THEN NULL ELSE CAST(dered_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(dered_u AS DOUBLE)) THEN NULL ELSE CAST(dered_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(dered_u AS DOUBLE)) THEN NULL ELSE CAST(dered_u AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(dered_u AS DOUBLE)) THEN NULL ELSE CAST(dered_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'dered_g' AS "column", avg((CASE WHEN isnan(CAST(dered_g AS DOUBLE)) THEN NULL ELSE CAST(dered_g AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(dered_g AS DOUBLE)) THEN NULL ELSE CAST(dered_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(dered_g AS DOUBLE)) THEN NULL ELSE CAST(dered_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(dered_g AS DOUBLE)) THEN NULL ELSE CAST(dered_g AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(dered_g AS DOUBLE)) THEN NULL ELSE CAST(dered_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'dered_r' AS "column", avg((CASE WHEN isnan(CAST(dered_r AS DOUBLE)) THEN NULL ELSE CAST(dered_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(dered_r AS DOUBLE)) THEN NULL ELSE CAST(dered_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(dered_r AS DOUBLE)) THEN NULL ELSE CAST(dered_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(dered_r AS DOUBLE)) THEN NULL ELSE CAST(dered_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(dered_r AS DOUBLE)) THEN NULL ELSE CAST(dered_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'dered_i' AS "column", avg((CASE WHEN isnan(CAST(dered_i AS DOUBLE)) THEN NULL ELSE CAST(dered_i AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(dered_i AS DOUBLE)) THEN NULL ELSE CAST(dered_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(dered_i AS DOUBLE)) THEN NULL ELSE CAST(dered_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(dered_i AS DOUBLE)) THEN NULL ELSE CAST(dered_i AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(dered_i AS DOUBLE)) THEN NULL ELSE CAST(dered_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'dered_z' AS "column", avg((CASE WHEN isnan(CAST(dered_z AS DOUBLE)) THEN NULL ELSE CAST(dered_z AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(dered_z AS DOUBLE)) THEN NULL ELSE CAST(dered_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(dered_z AS DOUBLE)) THEN NULL ELSE CAST(dered_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(dered_z AS DOUBLE)) THEN NULL ELSE CAST(dered_z AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(dered_z AS DOUBLE)) THEN NULL ELSE CAST(dered_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'extinction_u' AS "column", avg((CASE WHEN isnan(CAST(extinction_u AS DOUBLE)) THEN NULL ELSE CAST(extinction_u AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(extinction_u AS DOUBLE)) THEN NULL ELSE CAST(extinction_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(extinction_u AS DOUBLE)) THEN NULL ELSE CAST(extinction_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(extinction_u AS DOUBLE)) THEN NULL ELSE CAST(extinction_u AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(extinction_u AS DOUBLE)) THEN NULL ELSE CAST(extinction_u AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'extinction_g' AS "column", avg((CASE WHEN isnan(CAST(extinction_g AS DOUBLE)) THEN NULL ELSE CAST(extinction_g AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(extinction_g AS DOUBLE)) THEN NULL ELSE CAST(extinction_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(extinction_g AS DOUBLE)) THEN NULL ELSE CAST(extinction_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(extinction_g AS DOUBLE)) THEN NULL ELSE CAST(extinction_g AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(extinction_g AS DOUBLE)) THEN NULL ELSE CAST(extinction_g AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'extinction_r' AS "column", avg((CASE WHEN isnan(CAST(extinction_r AS DOUBLE)) THEN NULL ELSE CAST(extinction_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(extinction_r AS DOUBLE)) THEN NULL ELSE CAST(extinction_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(extinction_r AS DOUBLE)) THEN NULL ELSE CAST(extinction_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(extinction_r AS DOUBLE)) THEN NULL ELSE CAST(extinction_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(extinction_r AS DOUBLE)) THEN NULL ELSE CAST(extinction_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'extinction_i' AS "column", avg((CASE WHEN isnan(CAST(extinction_i AS DOUBLE)) THEN NULL ELSE CAST(extinction_i AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(extinction_i AS DOUBLE)) THEN NULL ELSE CAST(extinction_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(extinction_i AS DOUBLE)) THEN NULL ELSE CAST(extinction_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(extinction_i AS DOUBLE)) THEN NULL ELSE CAST(extinction_i AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(extinction_i AS DOUBLE)) THEN NULL ELSE CAST(extinction_i AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'extinction_z' AS "column", avg((CASE WHEN isnan(CAST(extinction_z AS DOUBLE)) THEN NULL ELSE CAST(extinction_z AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(extinction_z AS DOUBLE)) THEN NULL ELSE CAST(extinction_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(extinction_z AS DOUBLE)) THEN NULL ELSE CAST(extinction_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(extinction_z AS DOUBLE)) THEN NULL ELSE CAST(extinction_z AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(extinction_z AS DOUBLE)) THEN NULL ELSE CAST(extinction_z AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'petroMag_r' AS "column", avg((CASE WHEN isnan(CAST(petroMag_r AS DOUBLE)) THEN NULL ELSE CAST(petroMag_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(petroMag_r AS DOUBLE)) THEN NULL ELSE CAST(petroMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(petroMag_r AS DOUBLE)) THEN NULL ELSE CAST(petroMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(petroMag_r AS DOUBLE)) THEN NULL ELSE CAST(petroMag_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(petroMag_r AS DOUBLE)) THEN NULL ELSE CAST(petroMag_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'petroRad_r' AS "column", avg((CASE WHEN isnan(CAST(petroRad_r AS DOUBLE)) THEN NULL ELSE CAST(petroRad_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(petroRad_r AS DOUBLE)) THEN NULL ELSE CAST(petroRad_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(petroRad_r AS DOUBLE)) THEN NULL ELSE CAST(petroRad_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(petroRad_r AS DOUBLE)) THEN NULL ELSE CAST(petroRad_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(petroRad_r AS DOUBLE)) THEN NULL ELSE CAST(petroRad_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'petroR50_r' AS "column", avg((CASE WHEN isnan(CAST(petroR50_r AS DOUBLE)) THEN NULL ELSE CAST(petroR50_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(petroR50_r AS DOUBLE)) THEN NULL ELSE CAST(petroR50_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(petroR50_r AS DOUBLE)) THEN NULL ELSE CAST(petroR50_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(petroR50_r AS DOUBLE)) THEN NULL ELSE CAST(petroR50_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(petroR50_r AS DOUBLE)) THEN NULL ELSE CAST(petroR50_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'petroR90_r' AS "column", avg((CASE WHEN isnan(CAST(petroR90_r AS DOUBLE)) THEN NULL ELSE CAST(petroR90_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(petroR90_r AS DOUBLE)) THEN NULL ELSE CAST(petroR90_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(petroR90_r AS DOUBLE)) THEN NULL ELSE CAST(petroR90_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(petroR90_r AS DOUBLE)) THEN NULL ELSE CAST(petroR90_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(petroR90_r AS DOUBLE)) THEN NULL ELSE CAST(petroR90_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'fracDeV_r' AS "column", avg((CASE WHEN isnan(CAST(fracDeV_r AS DOUBLE)) THEN NULL ELSE CAST(fracDeV_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(fracDeV_r AS DOUBLE)) THEN NULL ELSE CAST(fracDeV_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(fracDeV_r AS DOUBLE)) THEN NULL ELSE CAST(fracDeV_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(fracDeV_r AS DOUBLE)) THEN NULL ELSE CAST(fracDeV_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(fracDeV_r AS DOUBLE)) THEN NULL ELSE CAST(fracDeV_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'deVRad_r' AS "column", avg((CASE WHEN isnan(CAST(deVRad_r AS DOUBLE)) THEN NULL ELSE CAST(deVRad_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(deVRad_r AS DOUBLE)) THEN NULL ELSE CAST(deVRad_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(deVRad_r AS DOUBLE)) THEN NULL ELSE CAST(deVRad_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(deVRad_r AS DOUBLE)) THEN NULL ELSE CAST(deVRad_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(deVRad_r AS DOUBLE)) THEN NULL ELSE CAST(deVRad_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'expRad_r' AS "column", avg((CASE WHEN isnan(CAST(expRad_r AS DOUBLE)) THEN NULL ELSE CAST(expRad_r AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(expRad_r AS DOUBLE)) THEN NULL ELSE CAST(expRad_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(expRad_r AS DOUBLE)) THEN NULL ELSE CAST(expRad_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(expRad_r AS DOUBLE)) THEN NULL ELSE CAST(expRad_r AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(expRad_r AS DOUBLE)) THEN NULL ELSE CAST(expRad_r AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'specObjID' AS "column", (SELECT CAST(min(specObjID) AS DOUBLE) FROM pop) + avg(CAST(specObjID - (SELECT min(specObjID) FROM pop) AS DOUBLE)) FILTER (WHERE hard) AS mean_hard, (SELECT CAST(min(specObjID) AS DOUBLE) FROM pop) + avg(CAST(specObjID - (SELECT min(specObjID) FROM pop) AS DOUBLE)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp(CAST(specObjID - (SELECT min(specObjID) FROM pop) AS DOUBLE)) FILTER (WHERE NOT hard) AS sd_normal, avg(CAST(specObjID - (SELECT min(specObjID) FROM pop) AS DOUBLE)) FILTER (WHERE hard) - avg(CAST(specObjID - (SELECT min(specObjID) FROM pop) AS DOUBLE)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'redshift' AS "column", avg((CASE WHEN isnan(CAST(redshift AS DOUBLE)) THEN NULL ELSE CAST(redshift AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(redshift AS DOUBLE)) THEN NULL ELSE CAST(redshift AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(redshift AS DOUBLE)) THEN NULL ELSE CAST(redshift AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(redshift AS DOUBLE)) THEN NULL ELSE CAST(redshift AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(redshift AS DOUBLE)) THEN NULL ELSE CAST(redshift AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'zErr' AS "column", avg((CASE WHEN isnan(CAST(zErr AS DOUBLE)) THEN NULL ELSE CAST(zErr AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(zErr AS DOUBLE)) THEN NULL ELSE CAST(zErr AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(zErr AS DOUBLE)) THEN NULL ELSE CAST(zErr AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(zErr AS DOUBLE)) THEN NULL ELSE CAST(zErr AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(zErr AS DOUBLE)) THEN NULL ELSE CAST(zErr AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'zWarning' AS "column", avg((CASE WHEN isnan(CAST(zWarning AS DOUBLE)) THEN NULL ELSE CAST(zWarning AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(zWarning AS DOUBLE)) THEN NULL ELSE CAST(zWarning AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(zWarning AS DOUBLE)) THEN NULL ELSE CAST(zWarning AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(zWarning AS DOUBLE)) THEN NULL ELSE CAST(zWarning AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(zWarning AS DOUBLE)) THEN NULL ELSE CAST(zWarning AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'plate' AS "column", avg((CASE WHEN isnan(CAST(plate AS DOUBLE)) THEN NULL ELSE CAST(plate AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(plate AS DOUBLE)) THEN NULL ELSE CAST(plate AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(plate AS DOUBLE)) THEN NULL ELSE CAST(plate AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(plate AS DOUBLE)) THEN NULL ELSE CAST(plate AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(plate AS DOUBLE)) THEN NULL ELSE CAST(plate AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'mjd' AS "column", avg((CASE WHEN isnan(CAST(mjd AS DOUBLE)) THEN NULL ELSE CAST(mjd AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(mjd AS DOUBLE)) THEN NULL ELSE CAST(mjd AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(mjd AS DOUBLE)) THEN NULL ELSE CAST(mjd AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(mjd AS DOUBLE)) THEN NULL ELSE CAST(mjd AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(mjd AS DOUBLE)) THEN NULL ELSE CAST(mjd AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
  UNION ALL SELECT 'fiberID' AS "column", avg((CASE WHEN isnan(CAST(fiberID AS DOUBLE)) THEN NULL ELSE CAST(fiberID AS DOUBLE) END)) FILTER (WHERE hard) AS mean_hard, avg((CASE WHEN isnan(CAST(fiberID AS DOUBLE)) THEN NULL ELSE CAST(fiberID AS DOUBLE) END)) FILTER (WHERE NOT hard) AS mean_normal, stddev_samp((CASE WHEN isnan(CAST(fiberID AS DOUBLE)) THEN NULL ELSE CAST(fiberID AS DOUBLE) END)) FILTER (WHERE NOT hard) AS sd_normal, avg((CASE WHEN isnan(CAST(fiberID AS DOUBLE)) THEN NULL ELSE CAST(fiberID AS DOUBLE) END)) FILTER (WHERE hard) - avg((CASE WHEN isnan(CAST(fiberID AS DOUBLE)) THEN NULL ELSE CAST(fiberID AS DOUBLE) END)) FILTER (WHERE NOT hard) AS diff FROM pop
), ok AS (
  SELECT "column", mean_hard, mean_normal, sd_normal, diff / sd_normal AS smd FROM long
  WHERE mean_hard IS NOT NULL AND sd_normal IS NOT NULL AND sd_normal > 0 AND NOT isnan(sd_normal) AND NOT isinf(sd_normal)
)
SELECT "column", mean_hard, mean_normal, sd_normal, smd,
       CAST(row_number() OVER (ORDER BY smd IS NULL, abs(smd) DESC, "column") AS INTEGER) AS rank
FROM ok WHERE NOT isnan(smd) AND NOT isinf(smd)
