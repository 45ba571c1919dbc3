-- Catalog rows missing none of the 11 raw serving fields.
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
SELECT idx, objid, dered_u, dered_g, dered_r, dered_i, dered_z, expRad_r, deVRad_r, petroRad_r, petroR50_r, petroR90_r, fracDeV_r
FROM catalog
WHERE (CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) IS NOT NULL AND (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) IS NOT NULL AND (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) IS NOT NULL AND (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) IS NOT NULL AND (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END) IS NOT NULL AND (CASE WHEN expRad_r IS NULL OR isnan(expRad_r) OR isinf(expRad_r) OR expRad_r <= -100 THEN NULL ELSE expRad_r END) IS NOT NULL AND (CASE WHEN deVRad_r IS NULL OR isnan(deVRad_r) OR isinf(deVRad_r) OR deVRad_r <= -100 THEN NULL ELSE deVRad_r END) IS NOT NULL AND (CASE WHEN petroRad_r IS NULL OR isnan(petroRad_r) OR isinf(petroRad_r) OR petroRad_r <= -100 THEN NULL ELSE petroRad_r END) IS NOT NULL AND (CASE WHEN petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100 THEN NULL ELSE petroR50_r END) IS NOT NULL AND (CASE WHEN petroR90_r IS NULL OR isnan(petroR90_r) OR isinf(petroR90_r) OR petroR90_r <= -100 THEN NULL ELSE petroR90_r END) IS NOT NULL AND (CASE WHEN fracDeV_r IS NULL OR isnan(fracDeV_r) OR isinf(fracDeV_r) OR fracDeV_r <= -100 THEN NULL ELSE fracDeV_r END) IS NOT NULL
