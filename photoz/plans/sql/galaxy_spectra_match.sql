-- Distinct photometric rows paired with each distinct spectrum.
WITH p AS (SELECT * FROM photo_obj QUALIFY row_number() OVER (PARTITION BY objid) = 1),
s AS (SELECT * FROM spec_obj WHERE bestObjID <> 0 QUALIFY row_number() OVER (PARTITION BY specObjID) = 1)
SELECT p.objid, s.specObjID, p.ra, p.dec, p.run, p.camcol, p.field, p.clean, s.z, s.zWarning, s.class
FROM p JOIN s ON s.bestObjID = p.objid
