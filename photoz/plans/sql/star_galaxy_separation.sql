-- psfMag_r - modelMag_r of every distinct photometric object (missing values as NULL).
WITH p AS (SELECT DISTINCT ON (objid) objid, psfMag_r, modelMag_r FROM photo_obj)
SELECT objid, (CASE WHEN psfMag_r IS NULL OR isnan(psfMag_r) OR isinf(psfMag_r) OR psfMag_r <= -100 THEN NULL ELSE psfMag_r END) - (CASE WHEN modelMag_r IS NULL OR isnan(modelMag_r) OR isinf(modelMag_r) OR modelMag_r <= -100 THEN NULL ELSE modelMag_r END) AS psf_model_r FROM p
