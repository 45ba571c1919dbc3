-- Clean galaxy pairs with good redshifts in [0.02, 0.35].
WITH p AS (SELECT * FROM photo_obj QUALIFY row_number() OVER (PARTITION BY objid) = 1),
s AS (SELECT * FROM spec_obj WHERE bestObjID <> 0 QUALIFY row_number() OVER (PARTITION BY specObjID) = 1)
SELECT p.objid, s.specObjID, s.z AS redshift, p.run, p.camcol, p.field
FROM p JOIN s ON s.bestObjID = p.objid
WHERE s.class = 'GALAXY' AND s.zWarning = 0 AND p.clean = 1 AND s.z BETWEEN 0.02 AND 0.35
