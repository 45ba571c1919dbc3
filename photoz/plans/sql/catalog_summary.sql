-- Catalog size, distinct fields, band frames and redshift range.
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
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT run, camcol, field FROM catalog)) AS n_fields,
       5 * (SELECT count(*) FROM (SELECT DISTINCT run, camcol, field FROM catalog)) AS n_band_frames,
       min(redshift) AS z_min, median(redshift) AS z_median, max(redshift) AS z_max
FROM catalog
