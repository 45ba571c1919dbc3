-- Lowest spectrum id per selected galaxy and its number of selected spectra.
WITH p AS (SELECT * FROM photo_obj QUALIFY row_number() OVER (PARTITION BY objid) = 1),
s AS (SELECT * FROM spec_obj WHERE bestObjID <> 0 QUALIFY row_number() OVER (PARTITION BY specObjID) = 1),
sel AS (
  SELECT p.objid, s.specObjID, s.z AS redshift
  FROM p JOIN s ON s.bestObjID = p.objid
  WHERE s.class = 'GALAXY' AND s.zWarning = 0 AND p.clean = 1 AND s.z BETWEEN 0.02 AND 0.35
)
SELECT objid, arg_min(specObjID, specObjID) AS specObjID, arg_min(redshift, specObjID) AS redshift,
       count(DISTINCT specObjID) AS n_spectra
FROM sel GROUP BY objid
