-- Gnomonic projection of each catalog galaxy into its field's u-band frame (1-based pixels).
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
), u AS (
  SELECT DISTINCT ON (run, camcol, field) run, camcol, field, height, width, wcs FROM frames WHERE band = 'u'
), t AS (
  SELECT c.idx, u.height, u.width, u.wcs,
         radians(c.ra) AS a, radians(c.dec) AS d, radians(u.wcs.crval1) AS a0, radians(u.wcs.crval2) AS d0
  FROM catalog c JOIN u USING (run, camcol, field)
), pr AS (
  SELECT *, sin(d) * sin(d0) + cos(d) * cos(d0) * cos(a - a0) AS den FROM t
), tp AS (
  SELECT *, degrees(cos(d) * sin(a - a0) / den) AS xi,
         degrees((sin(d) * cos(d0) - cos(d) * sin(d0) * cos(a - a0)) / den) AS eta,
         wcs.cd11 * wcs.cd22 - wcs.cd12 * wcs.cd21 AS det
  FROM pr
), px AS (
  SELECT idx, height, width,
         wcs.crpix1 + (wcs.cd22 * xi - wcs.cd12 * eta) / det AS x,
         wcs.crpix2 + (wcs.cd11 * eta - wcs.cd21 * xi) / det AS y
  FROM tp
)
SELECT idx, x, y, coalesce(x BETWEEN 0.5 AND width + 0.5 AND y BETWEEN 0.5 AND height + 0.5, false) AS on_frame
FROM px
