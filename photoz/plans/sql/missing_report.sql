-- Missing cells per raw field (NULL, NaN, inf or <= -100) and rows missing any.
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
), per AS (
  SELECT 'dered_u' AS "column", count(*) FILTER (WHERE (dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100)) AS n_missing FROM catalog
  UNION ALL SELECT 'dered_g' AS "column", count(*) FILTER (WHERE (dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100)) AS n_missing FROM catalog
  UNION ALL SELECT 'dered_r' AS "column", count(*) FILTER (WHERE (dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100)) AS n_missing FROM catalog
  UNION ALL SELECT 'dered_i' AS "column", count(*) FILTER (WHERE (dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100)) AS n_missing FROM catalog
  UNION ALL SELECT 'dered_z' AS "column", count(*) FILTER (WHERE (dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100)) AS n_missing FROM catalog
  UNION ALL SELECT 'expRad_r' AS "column", count(*) FILTER (WHERE (expRad_r IS NULL OR isnan(expRad_r) OR isinf(expRad_r) OR expRad_r <= -100)) AS n_missing FROM catalog
  UNION ALL SELECT 'deVRad_r' AS "column", count(*) FILTER (WHERE (deVRad_r IS NULL OR isnan(deVRad_r) OR isinf(deVRad_r) OR deVRad_r <= -100)) AS n_missing FROM catalog
  UNION ALL SELECT 'petroRad_r' AS "column", count(*) FILTER (WHERE (petroRad_r IS NULL OR isnan(petroRad_r) OR isinf(petroRad_r) OR petroRad_r <= -100)) AS n_missing FROM catalog
  UNION ALL SELECT 'petroR50_r' AS "column", count(*) FILTER (WHERE (petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100)) AS n_missing FROM catalog
  UNION ALL SELECT 'petroR90_r' AS "column", count(*) FILTER (WHERE (petroR90_r IS NULL OR isnan(petroR90_r) OR isinf(petroR90_r) OR petroR90_r <= -100)) AS n_missing FROM catalog
  UNION ALL SELECT 'fracDeV_r' AS "column", count(*) FILTER (WHERE (fracDeV_r IS NULL OR isnan(fracDeV_r) OR isinf(fracDeV_r) OR fracDeV_r <= -100)) AS n_missing FROM catalog
)
SELECT "column", n_missing, (SELECT count(*) FROM catalog) AS n_rows,
       (SELECT count(*) FROM catalog WHERE (dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100) OR (dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100) OR (dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100) OR (dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100) OR (dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100) OR (expRad_r IS NULL OR isnan(expRad_r) OR isinf(expRad_r) OR expRad_r <= -100) OR (deVRad_r IS NULL OR isnan(deVRad_r) OR isinf(deVRad_r) OR deVRad_r <= -100) OR (petroRad_r IS NULL OR isnan(petroRad_r) OR isinf(petroRad_r) OR petroRad_r <= -100) OR (petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100) OR (petroR90_r IS NULL OR isnan(petroR90_r) OR isinf(petroR90_r) OR petroR90_r <= -100) OR (fracDeV_r IS NULL OR isnan(fracDeV_r) OR isinf(fracDeV_r) OR fracDeV_r <= -100)) AS n_rows_any
FROM per
