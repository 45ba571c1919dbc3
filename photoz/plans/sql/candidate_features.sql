-- Missing means NULL, NaN, an infinity or a sentinel at or below -100; NaN is also tested by its text form,
-- since some stored NaN values compare as ordinary numbers here.
-- Wide screening table: masked numeric non-id, non-error catalog columns plus unclipped colours and
-- concentration; rows missing anything dropped.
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
), c AS (
  SELECT objid, redshift,
         (CASE WHEN CAST(modelMag_u AS DOUBLE) > -100 AND CAST(modelMag_u AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(modelMag_u AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(modelMag_u AS DOUBLE) END) AS modelMag_u,
         (CASE WHEN CAST(modelMag_g AS DOUBLE) > -100 AND CAST(modelMag_g AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(modelMag_g AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(modelMag_g AS DOUBLE) END) AS modelMag_g,
         (CASE WHEN CAST(modelMag_r AS DOUBLE) > -100 AND CAST(modelMag_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(modelMag_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(modelMag_r AS DOUBLE) END) AS modelMag_r,
         (CASE WHEN CAST(modelMag_i AS DOUBLE) > -100 AND CAST(modelMag_i AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(modelMag_i AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(modelMag_i AS DOUBLE) END) AS modelMag_i,
         (CASE WHEN CAST(modelMag_z AS DOUBLE) > -100 AND CAST(modelMag_z AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(modelMag_z AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(modelMag_z AS DOUBLE) END) AS modelMag_z,
         (CASE WHEN CAST(cModelMag_u AS DOUBLE) > -100 AND CAST(cModelMag_u AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(cModelMag_u AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(cModelMag_u AS DOUBLE) END) AS cModelMag_u,
         (CASE WHEN CAST(cModelMag_g AS DOUBLE) > -100 AND CAST(cModelMag_g AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(cModelMag_g AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(cModelMag_g AS DOUBLE) END) AS cModelMag_g,
         (CASE WHEN CAST(cModelMag_r AS DOUBLE) > -100 AND CAST(cModelMag_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(cModelMag_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(cModelMag_r AS DOUBLE) END) AS cModelMag_r,
         (CASE WHEN CAST(cModelMag_i AS DOUBLE) > -100 AND CAST(cModelMag_i AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(cModelMag_i AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(cModelMag_i AS DOUBLE) END) AS cModelMag_i,
         (CASE WHEN CAST(cModelMag_z AS DOUBLE) > -100 AND CAST(cModelMag_z AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(cModelMag_z AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(cModelMag_z AS DOUBLE) END) AS cModelMag_z,
         (CASE WHEN CAST(psfMag_u AS DOUBLE) > -100 AND CAST(psfMag_u AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(psfMag_u AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(psfMag_u AS DOUBLE) END) AS psfMag_u,
         (CASE WHEN CAST(psfMag_g AS DOUBLE) > -100 AND CAST(psfMag_g AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(psfMag_g AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(psfMag_g AS DOUBLE) END) AS psfMag_g,
         (CASE WHEN CAST(psfMag_r AS DOUBLE) > -100 AND CAST(psfMag_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(psfMag_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(psfMag_r AS DOUBLE) END) AS psfMag_r,
         (CASE WHEN CAST(psfMag_i AS DOUBLE) > -100 AND CAST(psfMag_i AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(psfMag_i AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(psfMag_i AS DOUBLE) END) AS psfMag_i,
         (CASE WHEN CAST(psfMag_z AS DOUBLE) > -100 AND CAST(psfMag_z AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(psfMag_z AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(psfMag_z AS DOUBLE) END) AS psfMag_z,
         (CASE WHEN CAST(dered_u AS DOUBLE) > -100 AND CAST(dered_u AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(dered_u AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(dered_u AS DOUBLE) END) AS dered_u,
         (CASE WHEN CAST(dered_g AS DOUBLE) > -100 AND CAST(dered_g AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(dered_g AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(dered_g AS DOUBLE) END) AS dered_g,
         (CASE WHEN CAST(dered_r AS DOUBLE) > -100 AND CAST(dered_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(dered_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(dered_r AS DOUBLE) END) AS dered_r,
         (CASE WHEN CAST(dered_i AS DOUBLE) > -100 AND CAST(dered_i AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(dered_i AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(dered_i AS DOUBLE) END) AS dered_i,
         (CASE WHEN CAST(dered_z AS DOUBLE) > -100 AND CAST(dered_z AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(dered_z AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(dered_z AS DOUBLE) END) AS dered_z,
         (CASE WHEN CAST(extinction_u AS DOUBLE) > -100 AND CAST(extinction_u AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(extinction_u AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(extinction_u AS DOUBLE) END) AS extinction_u,
         (CASE WHEN CAST(extinction_g AS DOUBLE) > -100 AND CAST(extinction_g AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(extinction_g AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(extinction_g AS DOUBLE) END) AS extinction_g,
         (CASE WHEN CAST(extinction_r AS DOUBLE) > -100 AND CAST(extinction_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(extinction_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(extinction_r AS DOUBLE) END) AS extinction_r,
         (CASE WHEN CAST(extinction_i AS DOUBLE) > -100 AND CAST(extinction_i AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(extinction_i AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(extinction_i AS DOUBLE) END) AS extinction_i,
         (CASE WHEN CAST(extinction_z AS DOUBLE) > -100 AND CAST(extinction_z AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(extinction_z AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(extinction_z AS DOUBLE) END) AS extinction_z,
         (CASE WHEN CAST(petroMag_r AS DOUBLE) > -100 AND CAST(petroMag_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(petroMag_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(petroMag_r AS DOUBLE) END) AS petroMag_r,
         (CASE WHEN CAST(petroRad_r AS DOUBLE) > -100 AND CAST(petroRad_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(petroRad_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(petroRad_r AS DOUBLE) END) AS petroRad_r,
         (CASE WHEN CAST(petroR50_r AS DOUBLE) > -100 AND CAST(petroR50_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(petroR50_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(petroR50_r AS DOUBLE) END) AS petroR50_r,
         (CASE WHEN CAST(petroR90_r AS DOUBLE) > -100 AND CAST(petroR90_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(petroR90_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(petroR90_r AS DOUBLE) END) AS petroR90_r,
         (CASE WHEN CAST(fracDeV_r AS DOUBLE) > -100 AND CAST(fracDeV_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(fracDeV_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(fracDeV_r AS DOUBLE) END) AS fracDeV_r,
         (CASE WHEN CAST(deVRad_r AS DOUBLE) > -100 AND CAST(deVRad_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(deVRad_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(deVRad_r AS DOUBLE) END) AS deVRad_r,
         (CASE WHEN CAST(expRad_r AS DOUBLE) > -100 AND CAST(expRad_r AS DOUBLE) <= 1.7976931348623157e308 AND CAST(CAST(expRad_r AS DOUBLE) AS VARCHAR) NOT LIKE '%nan' THEN CAST(expRad_r AS DOUBLE) END) AS expRad_r,
         (CASE WHEN dered_u > -100 AND dered_u <= 1.7976931348623157e308 AND CAST(dered_u AS VARCHAR) NOT LIKE '%nan' THEN dered_u END) - (CASE WHEN dered_g > -100 AND dered_g <= 1.7976931348623157e308 AND CAST(dered_g AS VARCHAR) NOT LIKE '%nan' THEN dered_g END) AS u_g,
         (CASE WHEN dered_g > -100 AND dered_g <= 1.7976931348623157e308 AND CAST(dered_g AS VARCHAR) NOT LIKE '%nan' THEN dered_g END) - (CASE WHEN dered_r > -100 AND dered_r <= 1.7976931348623157e308 AND CAST(dered_r AS VARCHAR) NOT LIKE '%nan' THEN dered_r END) AS g_r,
         (CASE WHEN dered_r > -100 AND dered_r <= 1.7976931348623157e308 AND CAST(dered_r AS VARCHAR) NOT LIKE '%nan' THEN dered_r END) - (CASE WHEN dered_i > -100 AND dered_i <= 1.7976931348623157e308 AND CAST(dered_i AS VARCHAR) NOT LIKE '%nan' THEN dered_i END) AS r_i,
         (CASE WHEN dered_i > -100 AND dered_i <= 1.7976931348623157e308 AND CAST(dered_i AS VARCHAR) NOT LIKE '%nan' THEN dered_i END) - (CASE WHEN dered_z > -100 AND dered_z <= 1.7976931348623157e308 AND CAST(dered_z AS VARCHAR) NOT LIKE '%nan' THEN dered_z END) AS i_z,
         CASE WHEN (CASE WHEN petroR50_r > -100 AND petroR50_r <= 1.7976931348623157e308 AND CAST(petroR50_r AS VARCHAR) NOT LIKE '%nan' THEN petroR50_r END) <> 0 THEN (CASE WHEN petroR90_r > -100 AND petroR90_r <= 1.7976931348623157e308 AND CAST(petroR90_r AS VARCHAR) NOT LIKE '%nan' THEN petroR90_r END) / (CASE WHEN petroR50_r > -100 AND petroR50_r <= 1.7976931348623157e308 AND CAST(petroR50_r AS VARCHAR) NOT LIKE '%nan' THEN petroR50_r END) END AS conc_r
  FROM catalog
)
SELECT * FROM c WHERE redshift IS NOT NULL AND modelMag_u IS NOT NULL AND modelMag_g IS NOT NULL AND modelMag_r IS NOT NULL AND modelMag_i IS NOT NULL AND modelMag_z IS NOT NULL AND cModelMag_u IS NOT NULL AND cModelMag_g IS NOT NULL AND cModelMag_r IS NOT NULL AND cModelMag_i IS NOT NULL AND cModelMag_z IS NOT NULL AND psfMag_u IS NOT NULL AND psfMag_g IS NOT NULL AND psfMag_r IS NOT NULL AND psfMag_i IS NOT NULL AND psfMag_z IS NOT NULL AND dered_u IS NOT NULL AND dered_g IS NOT NULL AND dered_r IS NOT NULL AND dered_i IS NOT NULL AND dered_z IS NOT NULL AND extinction_u IS NOT NULL AND extinction_g IS NOT NULL AND extinction_r IS NOT NULL AND extinction_i IS NOT NULL AND extinction_z IS NOT NULL AND petroMag_r IS NOT NULL AND petroRad_r IS NOT NULL AND petroR50_r IS NOT NULL AND petroR90_r IS NOT NULL AND fracDeV_r IS NOT NULL AND deVRad_r IS NOT NULL AND expRad_r IS NOT NULL AND u_g IS NOT NULL AND g_r IS NOT NULL AND r_i IS NOT NULL AND i_z IS NOT NULL AND conc_r IS NOT NULL
