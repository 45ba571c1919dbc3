-- Clipped and unclipped dust-corrected colours and model-magnitude colours of every catalog galaxy.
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
)
SELECT objid,
       (CASE WHEN ((CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) - (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) - (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) - (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END)) END) AS u_g,
       (CASE WHEN ((CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) - (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) - (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) - (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END)) END) AS g_r,
       (CASE WHEN ((CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) - (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) - (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) - (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END)) END) AS r_i,
       (CASE WHEN ((CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) - (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) - (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) - (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END)) END) AS i_z,
       (CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) - (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) AS u_g_raw,
       (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) - (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) AS g_r_raw,
       (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) - (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) AS r_i_raw,
       (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) - (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END) AS i_z_raw,
       (CASE WHEN modelMag_u IS NULL OR isnan(modelMag_u) OR isinf(modelMag_u) OR modelMag_u <= -100 THEN NULL ELSE modelMag_u END) - (CASE WHEN modelMag_g IS NULL OR isnan(modelMag_g) OR isinf(modelMag_g) OR modelMag_g <= -100 THEN NULL ELSE modelMag_g END) AS mu_g,
       (CASE WHEN modelMag_g IS NULL OR isnan(modelMag_g) OR isinf(modelMag_g) OR modelMag_g <= -100 THEN NULL ELSE modelMag_g END) - (CASE WHEN modelMag_r IS NULL OR isnan(modelMag_r) OR isinf(modelMag_r) OR modelMag_r <= -100 THEN NULL ELSE modelMag_r END) AS mg_r,
       (CASE WHEN modelMag_r IS NULL OR isnan(modelMag_r) OR isinf(modelMag_r) OR modelMag_r <= -100 THEN NULL ELSE modelMag_r END) - (CASE WHEN modelMag_i IS NULL OR isnan(modelMag_i) OR isinf(modelMag_i) OR modelMag_i <= -100 THEN NULL ELSE modelMag_i END) AS mr_i,
       (CASE WHEN modelMag_i IS NULL OR isnan(modelMag_i) OR isinf(modelMag_i) OR modelMag_i <= -100 THEN NULL ELSE modelMag_i END) - (CASE WHEN modelMag_z IS NULL OR isnan(modelMag_z) OR isinf(modelMag_z) OR modelMag_z <= -100 THEN NULL ELSE modelMag_z END) AS mi_z
FROM catalog
