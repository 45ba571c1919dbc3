-- Contiguous shards of ceil(N/64) idx values with names.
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
), sz AS (SELECT CAST(ceil(count(*) / 64.0) AS BIGINT) AS size FROM catalog),
sh AS (SELECT CAST(idx // (SELECT size FROM sz) AS INTEGER) AS shard, * FROM catalog)
SELECT shard, min(idx) AS start_idx, max(idx) + 1 AS end_idx, count(*) AS n_rows,
       count(DISTINCT (run, camcol, field)) AS n_fields,
       printf('images_%07d_%07d', min(idx), max(idx) + 1) AS name
FROM sh GROUP BY shard
