-- Distinct photometric rows with sentinels (<= -100), NaN and infinities in every double column as NULL.
WITH p AS (SELECT DISTINCT ON (objid) * FROM photo_obj)
SELECT objid,
       (CASE WHEN ra IS NULL OR isnan(ra) OR isinf(ra) OR ra <= -100 THEN NULL ELSE ra END) AS ra,
       (CASE WHEN dec IS NULL OR isnan(dec) OR isinf(dec) OR dec <= -100 THEN NULL ELSE dec END) AS dec,
       run,
       rerun,
       camcol,
       field,
       (CASE WHEN modelMag_u IS NULL OR isnan(modelMag_u) OR isinf(modelMag_u) OR modelMag_u <= -100 THEN NULL ELSE modelMag_u END) AS modelMag_u,
       (CASE WHEN modelMag_g IS NULL OR isnan(modelMag_g) OR isinf(modelMag_g) OR modelMag_g <= -100 THEN NULL ELSE modelMag_g END) AS modelMag_g,
       (CASE WHEN modelMag_r IS NULL OR isnan(modelMag_r) OR isinf(modelMag_r) OR modelMag_r <= -100 THEN NULL ELSE modelMag_r END) AS modelMag_r,
       (CASE WHEN modelMag_i IS NULL OR isnan(modelMag_i) OR isinf(modelMag_i) OR modelMag_i <= -100 THEN NULL ELSE modelMag_i END) AS modelMag_i,
       (CASE WHEN modelMag_z IS NULL OR isnan(modelMag_z) OR isinf(modelMag_z) OR modelMag_z <= -100 THEN NULL ELSE modelMag_z END) AS modelMag_z,
       (CASE WHEN modelMagErr_u IS NULL OR isnan(modelMagErr_u) OR isinf(modelMagErr_u) OR modelMagErr_u <= -100 THEN NULL ELSE modelMagErr_u END) AS modelMagErr_u,
       (CASE WHEN modelMagErr_g IS NULL OR isnan(modelMagErr_g) OR isinf(modelMagErr_g) OR modelMagErr_g <= -100 THEN NULL ELSE modelMagErr_g END) AS modelMagErr_g,
       (CASE WHEN modelMagErr_r IS NULL OR isnan(modelMagErr_r) OR isinf(modelMagErr_r) OR modelMagErr_r <= -100 THEN NULL ELSE modelMagErr_r END) AS modelMagErr_r,
       (CASE WHEN modelMagErr_i IS NULL OR isnan(modelMagErr_i) OR isinf(modelMagErr_i) OR modelMagErr_i <= -100 THEN NULL ELSE modelMagErr_i END) AS modelMagErr_i,
       (CASE WHEN modelMagErr_z IS NULL OR isnan(modelMagErr_z) OR isinf(modelMagErr_z) OR modelMagErr_z <= -100 THEN NULL ELSE modelMagErr_z END) AS modelMagErr_z,
       (CASE WHEN cModelMag_u IS NULL OR isnan(cModelMag_u) OR isinf(cModelMag_u) OR cModelMag_u <= -100 THEN NULL ELSE cModelMag_u END) AS cModelMag_u,
       (CASE WHEN cModelMag_g IS NULL OR isnan(cModelMag_g) OR isinf(cModelMag_g) OR cModelMag_g <= -100 THEN NULL ELSE cModelMag_g END) AS cModelMag_g,
       (CASE WHEN cModelMag_r IS NULL OR isnan(cModelMag_r) OR isinf(cModelMag_r) OR cModelMag_r <= -100 THEN NULL ELSE cModelMag_r END) AS cModelMag_r,
       (CASE WHEN cModelMag_i IS NULL OR isnan(cModelMag_i) OR isinf(cModelMag_i) OR cModelMag_i <= -100 THEN NULL ELSE cModelMag_i END) AS cModelMag_i,
       (CASE WHEN cModelMag_z IS NULL OR isnan(cModelMag_z) OR isinf(cModelMag_z) OR cModelMag_z <= -100 THEN NULL ELSE cModelMag_z END) AS cModelMag_z,
       (CASE WHEN psfMag_u IS NULL OR isnan(psfMag_u) OR isinf(psfMag_u) OR psfMag_u <= -100 THEN NULL ELSE psfMag_u END) AS psfMag_u,
       (CASE WHEN psfMag_g IS NULL OR isnan(psfMag_g) OR isinf(psfMag_g) OR psfMag_g <= -100 THEN NULL ELSE psfMag_g END) AS psfMag_g,
       (CASE WHEN psfMag_r IS NULL OR isnan(psfMag_r) OR isinf(psfMag_r) OR psfMag_r <= -100 THEN NULL ELSE psfMag_r END) AS psfMag_r,
       (CASE WHEN psfMag_i IS NULL OR isnan(psfMag_i) OR isinf(psfMag_i) OR psfMag_i <= -100 THEN NULL ELSE psfMag_i END) AS psfMag_i,
       (CASE WHEN psfMag_z IS NULL OR isnan(psfMag_z) OR isinf(psfMag_z) OR psfMag_z <= -100 THEN NULL ELSE psfMag_z END) AS psfMag_z,
       (CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) AS dered_u,
       (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) AS dered_g,
       (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) AS dered_r,
       (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) AS dered_i,
       (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END) AS dered_z,
       (CASE WHEN extinction_u IS NULL OR isnan(extinction_u) OR isinf(extinction_u) OR extinction_u <= -100 THEN NULL ELSE extinction_u END) AS extinction_u,
       (CASE WHEN extinction_g IS NULL OR isnan(extinction_g) OR isinf(extinction_g) OR extinction_g <= -100 THEN NULL ELSE extinction_g END) AS extinction_g,
       (CASE WHEN extinction_r IS NULL OR isnan(extinction_r) OR isinf(extinction_r) OR extinction_r <= -100 THEN NULL ELSE extinction_r END) AS extinction_r,
       (CASE WHEN extinction_i IS NULL OR isnan(extinction_i) OR isinf(extinction_i) OR extinction_i <= -100 THEN NULL ELSE extinction_i END) AS extinction_i,
       (CASE WHEN extinction_z IS NULL OR isnan(extinction_z) OR isinf(extinction_z) OR extinction_z <= -100 THEN NULL ELSE extinction_z END) AS extinction_z,
       (CASE WHEN petroMag_r IS NULL OR isnan(petroMag_r) OR isinf(petroMag_r) OR petroMag_r <= -100 THEN NULL ELSE petroMag_r END) AS petroMag_r,
       (CASE WHEN petroRad_r IS NULL OR isnan(petroRad_r) OR isinf(petroRad_r) OR petroRad_r <= -100 THEN NULL ELSE petroRad_r END) AS petroRad_r,
       (CASE WHEN petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100 THEN NULL ELSE petroR50_r END) AS petroR50_r,
       (CASE WHEN petroR90_r IS NULL OR isnan(petroR90_r) OR isinf(petroR90_r) OR petroR90_r <= -100 THEN NULL ELSE petroR90_r END) AS petroR90_r,
       (CASE WHEN fracDeV_r IS NULL OR isnan(fracDeV_r) OR isinf(fracDeV_r) OR fracDeV_r <= -100 THEN NULL ELSE fracDeV_r END) AS fracDeV_r,
       (CASE WHEN deVRad_r IS NULL OR isnan(deVRad_r) OR isinf(deVRad_r) OR deVRad_r <= -100 THEN NULL ELSE deVRad_r END) AS deVRad_r,
       (CASE WHEN expRad_r IS NULL OR isnan(expRad_r) OR isinf(expRad_r) OR expRad_r <= -100 THEN NULL ELSE expRad_r END) AS expRad_r,
       clean
FROM p
