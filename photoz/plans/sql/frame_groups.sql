-- Per field with catalog galaxies: galaxy count, usable bands, missing bands and whether all five are usable.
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
), fr AS (
  SELECT DISTINCT run, camcol, field, band FROM frames
  WHERE pixels IS NOT NULL AND len(pixels) = height * width
), g AS (
  SELECT run, camcol, field, count(*) AS n_galaxies FROM catalog GROUP BY ALL
), b AS (
  SELECT g.run, g.camcol, g.field, g.n_galaxies,
         CAST(count(fr.band) AS INTEGER) AS n_bands,
         coalesce(list(fr.band) FILTER (WHERE fr.band IS NOT NULL), []) AS bands
  FROM g LEFT JOIN fr USING (run, camcol, field)
  GROUP BY ALL
)
SELECT run, camcol, field, n_galaxies, n_bands,
       (CASE WHEN list_contains(bands, 'u') THEN '' ELSE 'u' END) ||
       (CASE WHEN list_contains(bands, 'g') THEN '' ELSE 'g' END) ||
       (CASE WHEN list_contains(bands, 'r') THEN '' ELSE 'r' END) ||
       (CASE WHEN list_contains(bands, 'i') THEN '' ELSE 'i' END) ||
       (CASE WHEN list_contains(bands, 'z') THEN '' ELSE 'z' END) AS missing_bands,
       n_bands = 5 AS ok
FROM b
