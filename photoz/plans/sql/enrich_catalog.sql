-- Catalog rows with ten extra photometric columns and their missing count.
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
SELECT c.idx, c.objid, c.redshift, x.cModelMag_u, x.cModelMag_g, x.cModelMag_r, x.cModelMag_i, x.cModelMag_z,
       x.psfMag_u, x.psfMag_g, x.psfMag_r, x.psfMag_i, x.psfMag_z,
       CAST((x.cModelMag_u IS NULL OR isnan(x.cModelMag_u))::INT + (x.cModelMag_g IS NULL OR isnan(x.cModelMag_g))::INT
          + (x.cModelMag_r IS NULL OR isnan(x.cModelMag_r))::INT + (x.cModelMag_i IS NULL OR isnan(x.cModelMag_i))::INT
          + (x.cModelMag_z IS NULL OR isnan(x.cModelMag_z))::INT + (x.psfMag_u IS NULL OR isnan(x.psfMag_u))::INT
          + (x.psfMag_g IS NULL OR isnan(x.psfMag_g))::INT + (x.psfMag_r IS NULL OR isnan(x.psfMag_r))::INT
          + (x.psfMag_i IS NULL OR isnan(x.psfMag_i))::INT + (x.psfMag_z IS NULL OR isnan(x.psfMag_z))::INT AS INTEGER) AS n_missing
FROM catalog c LEFT JOIN (SELECT * FROM photo_obj QUALIFY row_number() OVER (PARTITION BY objid) = 1) x USING (objid)
ORDER BY c.idx
