-- Nearest-centred r-band frame covering each request position, within 8 arcsec of the frame edge.
WITH pts AS (
  SELECT DISTINCT ON (request_id) request_id, ra, dec FROM requests WHERE ra IS NOT NULL AND dec IS NOT NULL
), fr AS (
  SELECT DISTINCT ON (run, camcol, field) run, camcol, field, height, width, wcs FROM frames WHERE band = 'r'
), t AS (
  SELECT p.request_id, p.ra, p.dec, f.run, f.camcol, f.field, f.height, f.width, f.wcs,
         radians(p.ra) AS a, radians(p.dec) AS d, radians(f.wcs.crval1) AS a0, radians(f.wcs.crval2) AS d0
  FROM pts p CROSS JOIN fr f
), pr AS (
  SELECT *, sin(d) * sin(d0) + cos(d) * cos(d0) * cos(a - a0) AS den FROM t
), tp AS (
  SELECT *, degrees(cos(d) * sin(a - a0) / den) AS xi,
         degrees((sin(d) * cos(d0) - cos(d) * sin(d0) * cos(a - a0)) / den) AS eta,
         wcs.cd11 * wcs.cd22 - wcs.cd12 * wcs.cd21 AS det
  FROM pr
), px AS (
  SELECT *, wcs.crpix1 + (wcs.cd22 * xi - wcs.cd12 * eta) / det AS x,
         wcs.crpix2 + (wcs.cd11 * eta - wcs.cd21 * xi) / det AS y,
         8.0 / 0.396 AS m
  FROM tp
), hits AS (
  SELECT request_id, run, camcol, field,
         3600 * degrees(2 * asin(sqrt(least(1.0, pow(sin((d0 - d) / 2), 2) + cos(d) * cos(d0) * pow(sin((a0 - a) / 2), 2))))) AS sep_arcsec
  FROM px
  WHERE den > 0 AND x BETWEEN 1 - m AND width + m AND y BETWEEN 1 - m AND height + m
)
SELECT request_id, run, camcol, field, sep_arcsec FROM hits
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sep_arcsec, run, camcol, field) = 1
