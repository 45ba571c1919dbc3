-- Seeded shuffled 3-fold labels: rank by md5 of seed and objid, fold = rank mod 3.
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
), f AS (
  SELECT objid, redshift,
         (CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) AS dered_u,
         (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) AS dered_g,
         (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) AS dered_r,
         (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) AS dered_i,
         (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END) AS dered_z,
         (CASE WHEN ((CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) - (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) - (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) - (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END)) END) AS g_r,
         (CASE WHEN ((CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) - (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) - (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) - (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END)) END) AS u_g,
         (CASE WHEN ((CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) - (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) - (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) - (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END)) END) AS r_i,
         (CASE WHEN ((CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) - (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) - (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) - (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END)) END) AS i_z,
         (CASE WHEN (CASE WHEN expRad_r IS NULL OR isnan(expRad_r) OR isinf(expRad_r) OR expRad_r <= -100 THEN NULL ELSE expRad_r END) < 0 THEN 0.0 ELSE ln(1 + (CASE WHEN expRad_r IS NULL OR isnan(expRad_r) OR isinf(expRad_r) OR expRad_r <= -100 THEN NULL ELSE expRad_r END)) END) AS log_expRad_r,
         (CASE WHEN (CASE WHEN deVRad_r IS NULL OR isnan(deVRad_r) OR isinf(deVRad_r) OR deVRad_r <= -100 THEN NULL ELSE deVRad_r END) < 0 THEN 0.0 ELSE ln(1 + (CASE WHEN deVRad_r IS NULL OR isnan(deVRad_r) OR isinf(deVRad_r) OR deVRad_r <= -100 THEN NULL ELSE deVRad_r END)) END) AS log_deVRad_r,
         (CASE WHEN (CASE WHEN petroRad_r IS NULL OR isnan(petroRad_r) OR isinf(petroRad_r) OR petroRad_r <= -100 THEN NULL ELSE petroRad_r END) < 0 THEN 0.0 ELSE ln(1 + (CASE WHEN petroRad_r IS NULL OR isnan(petroRad_r) OR isinf(petroRad_r) OR petroRad_r <= -100 THEN NULL ELSE petroRad_r END)) END) AS log_petroRad_r,
         (CASE WHEN (CASE WHEN petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100 THEN NULL ELSE petroR50_r END) < 0 THEN 0.0 ELSE ln(1 + (CASE WHEN petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100 THEN NULL ELSE petroR50_r END)) END) AS log_petroR50_r,
         (CASE WHEN (CASE WHEN petroR90_r IS NULL OR isnan(petroR90_r) OR isinf(petroR90_r) OR petroR90_r <= -100 THEN NULL ELSE petroR90_r END) < 0 THEN 0.0 ELSE ln(1 + (CASE WHEN petroR90_r IS NULL OR isnan(petroR90_r) OR isinf(petroR90_r) OR petroR90_r <= -100 THEN NULL ELSE petroR90_r END)) END) AS log_petroR90_r,
         (CASE WHEN fracDeV_r IS NULL OR isnan(fracDeV_r) OR isinf(fracDeV_r) OR fracDeV_r <= -100 THEN NULL ELSE fracDeV_r END) AS fracDeV_r,
         (CASE WHEN (CASE WHEN petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100 THEN NULL ELSE petroR50_r END) <> 0 THEN (CASE WHEN petroR90_r IS NULL OR isnan(petroR90_r) OR isinf(petroR90_r) OR petroR90_r <= -100 THEN NULL ELSE petroR90_r END) / (CASE WHEN petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100 THEN NULL ELSE petroR50_r END) END) AS conc_r
  FROM catalog
), t AS (
  SELECT * FROM f WHERE dered_u IS NOT NULL AND dered_g IS NOT NULL AND dered_r IS NOT NULL AND dered_i IS NOT NULL AND dered_z IS NOT NULL AND g_r IS NOT NULL AND u_g IS NOT NULL AND r_i IS NOT NULL AND i_z IS NOT NULL AND log_expRad_r IS NOT NULL AND log_deVRad_r IS NOT NULL AND log_petroRad_r IS NOT NULL AND log_petroR50_r IS NOT NULL AND log_petroR90_r IS NOT NULL AND fracDeV_r IS NOT NULL AND conc_r IS NOT NULL
)
SELECT objid, CAST((row_number() OVER (ORDER BY md5('42:' || CAST(objid AS VARCHAR)), objid) - 1) % 3 AS INTEGER) AS fold
FROM t
