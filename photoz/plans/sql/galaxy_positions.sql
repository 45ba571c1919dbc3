-- Comoving 3-D position (Gly) of every catalog galaxy; y points to the pole.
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
), gl(node, weight) AS (
  VALUES (-0.9602898564975362, 0.10122853629037706), (-0.7966664774136267, 0.22238103445337443),
         (-0.525532409916329, 0.3137066458778869), (-0.18343464249564978, 0.36268378337836166),
         (0.18343464249564978, 0.36268378337836166), (0.525532409916329, 0.3137066458778869),
         (0.7966664774136267, 0.22238103445337443), (0.9602898564975362, 0.10122853629037706)
), terms AS (
  SELECT c.objid, c.redshift, gl.weight, c.redshift / 2 * (gl.node + 1) AS x
  FROM catalog c, gl
), sums AS (
  SELECT objid, any_value(redshift) AS redshift,
         any_value(redshift) / 2 * sum(weight / sqrt(0.30966 * pow(1 + x, 3) + 1 - 0.30966)) AS com,
         any_value(redshift) / 2 * sum(weight / ((1 + x) * sqrt(0.30966 * pow(1 + x, 3) + 1 - 0.30966))) AS lt
  FROM terms GROUP BY objid
), dist AS (
  SELECT s.objid, c.ra, c.dec,
         CASE WHEN s.redshift IS NULL THEN NULL WHEN s.redshift <= 0 THEN 0.0 ELSE 299792.458 / 67.66 * 3.26156e-3 * s.com END AS d
  FROM sums s JOIN catalog c USING (objid)
)
SELECT objid, d AS distance_gly,
       d * cos(radians(dec)) * cos(radians(ra)) AS x,
       d * sin(radians(dec)) AS y,
       d * cos(radians(dec)) * sin(radians(ra)) AS z_pos
FROM dist
