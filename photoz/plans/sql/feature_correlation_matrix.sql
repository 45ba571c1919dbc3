-- |r| of every ordered pair of training features, 1 on the diagonal.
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
), f AS (
  SELECT objid, redshift,
         (CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) AS dered_u,
         (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) AS dered_g,
         (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) AS dered_r,
         (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) AS dered_i,
         (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END) AS dered_z,
         (CASE WHEN ((CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) - (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) - (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END) - (CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END)) END) AS g_r,
         (CASE WHEN ((CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) - (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) - (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_u IS NULL OR isnan(dered_u) OR isinf(dered_u) OR dered_u <= -100 THEN NULL ELSE dered_u END) - (CASE WHEN dered_g IS NULL OR isnan(dered_g) OR isinf(dered_g) OR dered_g <= -100 THEN NULL ELSE dered_g END)) END) AS u_g,
         (CASE WHEN ((CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) - (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) - (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_r IS NULL OR isnan(dered_r) OR isinf(dered_r) OR dered_r <= -100 THEN NULL ELSE dered_r END) - (CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END)) END) AS r_i,
         (CASE WHEN ((CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) - (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END)) < -1 THEN -1.0 WHEN ((CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) - (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END)) > 4 THEN 4.0 ELSE ((CASE WHEN dered_i IS NULL OR isnan(dered_i) OR isinf(dered_i) OR dered_i <= -100 THEN NULL ELSE dered_i END) - (CASE WHEN dered_z IS NULL OR isnan(dered_z) OR isinf(dered_z) OR dered_z <= -100 THEN NULL ELSE dered_z END)) END) AS i_z,
         (CASE WHEN (CASE WHEN expRad_r IS NULL OR isnan(expRad_r) OR isinf(expRad_r) OR expRad_r <= -100 THEN NULL ELSE expRad_r END) < 0 THEN 0.0 ELSE ln(1 + (CASE WHEN expRad_r IS NULL OR isnan(expRad_r) OR isinf(expRad_r) OR expRad_r <= -100 THEN NULL ELSE expRad_r END)) END) AS log_expRad_r,
         (CASE WHEN (CASE WHEN deVRad_r IS NULL OR isnan(deVRad_r) OR isinf(deVRad_r) OR deVRad_r <= -100 THEN NULL ELSE deVRad_r END) < 0 THEN 0.0 ELSE ln(1 + (CASE WHEN deVRad_r IS NULL OR isnan(deVRad_r) OR isinf(deVRad_r) OR deVRad_r <= -100 THEN NULL ELSE deVRad_r END)) END) AS log_deVRad_r,
         (CASE WHEN (CASE WHEN petroRad_r IS NULL OR isnan(petroRad_r) OR isinf(petroRad_r) OR petroRad_r <= -100 THEN NULL ELSE petroRad_r END) < 0 THEN 0.0 ELSE ln(1 + (CASE WHEN petroRad_r IS NULL OR isnan(petroRad_r) OR isinf(petroRad_r) OR petroRad_r <= -100 THEN NULL ELSE petroRad_r END)) END) AS log_petroRad_r,
         (CASE WHEN (CASE WHEN petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100 THEN NULL ELSE petroR50_r END) < 0 THEN 0.0 ELSE ln(1 + (CASE WHEN petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100 THEN NULL ELSE petroR50_r END)) END) AS log_petroR50_r,
         (CASE WHEN (CASE WHEN petroR90_r IS NULL OR isnan(petroR90_r) OR isinf(petroR90_r) OR petroR90_r <= -100 THEN NULL ELSE petroR90_r END) < 0 THEN 0.0 ELSE ln(1 + (CASE WHEN petroR90_r IS NULL OR isnan(petroR90_r) OR isinf(petroR90_r) OR petroR90_r <= -100 THEN NULL ELSE petroR90_r END)) END) AS log_petroR90_r,
         (CASE WHEN fracDeV_r IS NULL OR isnan(fracDeV_r) OR isinf(fracDeV_r) OR fracDeV_r <= -100 THEN NULL ELSE fracDeV_r END) AS fracDeV_r,
         (CASE WHEN (CASE WHEN petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100 THEN NULL ELSE petroR50_r END) <> 0 THEN (CASE WHEN petroR90_r IS NULL OR isnan(petroR90_r) OR isinf(petroR90_r) OR petroR90_r <= -100 THEN NULL ELSE petroR90_r END) / (CASE WHEN petroR50_r IS NULL OR isnan(petroR50_r) OR isinf(petroR50_r) OR petroR50_r <= -100 THEN NULL ELSE petroR50_r END) END) AS conc_r
  FROM catalog
), t AS (
  SELECT * FROM f WHERE dered_u IS NOT NULL AND dered_g IS NOT NULL AND dered_r IS NOT NULL AND dered_i IS NOT NULL AND dered_z IS NOT NULL AND g_r IS NOT NULL AND u_g IS NOT NULL AND r_i IS NOT NULL AND i_z IS NOT NULL AND log_expRad_r IS NOT NULL AND log_deVRad_r IS NOT NULL AND log_petroRad_r IS NOT NULL AND log_petroR50_r IS NOT NULL AND log_petroR90_r IS NOT NULL AND fracDeV_r IS NOT NULL AND conc_r IS NOT NULL
), c AS (
  SELECT 'dered_u' AS a, 'dered_g' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(dered_g) > 0 THEN corr(dered_u, dered_g) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'dered_r' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(dered_r) > 0 THEN corr(dered_u, dered_r) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'dered_i' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(dered_i) > 0 THEN corr(dered_u, dered_i) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'dered_z' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(dered_z) > 0 THEN corr(dered_u, dered_z) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'g_r' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(g_r) > 0 THEN corr(dered_u, g_r) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'u_g' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(u_g) > 0 THEN corr(dered_u, u_g) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'r_i' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(r_i) > 0 THEN corr(dered_u, r_i) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'i_z' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(i_z) > 0 THEN corr(dered_u, i_z) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'log_expRad_r' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(log_expRad_r) > 0 THEN corr(dered_u, log_expRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'log_deVRad_r' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(log_deVRad_r) > 0 THEN corr(dered_u, log_deVRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(dered_u, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(dered_u, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(dered_u, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(dered_u, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'dered_u' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(dered_u) > 0 AND stddev_pop(conc_r) > 0 THEN corr(dered_u, conc_r) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'dered_r' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(dered_r) > 0 THEN corr(dered_g, dered_r) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'dered_i' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(dered_i) > 0 THEN corr(dered_g, dered_i) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'dered_z' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(dered_z) > 0 THEN corr(dered_g, dered_z) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'g_r' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(g_r) > 0 THEN corr(dered_g, g_r) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'u_g' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(u_g) > 0 THEN corr(dered_g, u_g) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'r_i' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(r_i) > 0 THEN corr(dered_g, r_i) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'i_z' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(i_z) > 0 THEN corr(dered_g, i_z) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'log_expRad_r' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(log_expRad_r) > 0 THEN corr(dered_g, log_expRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'log_deVRad_r' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(log_deVRad_r) > 0 THEN corr(dered_g, log_deVRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(dered_g, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(dered_g, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(dered_g, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(dered_g, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'dered_g' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(dered_g) > 0 AND stddev_pop(conc_r) > 0 THEN corr(dered_g, conc_r) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'dered_i' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(dered_i) > 0 THEN corr(dered_r, dered_i) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'dered_z' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(dered_z) > 0 THEN corr(dered_r, dered_z) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'g_r' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(g_r) > 0 THEN corr(dered_r, g_r) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'u_g' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(u_g) > 0 THEN corr(dered_r, u_g) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'r_i' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(r_i) > 0 THEN corr(dered_r, r_i) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'i_z' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(i_z) > 0 THEN corr(dered_r, i_z) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'log_expRad_r' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(log_expRad_r) > 0 THEN corr(dered_r, log_expRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'log_deVRad_r' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(log_deVRad_r) > 0 THEN corr(dered_r, log_deVRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(dered_r, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(dered_r, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(dered_r, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(dered_r, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'dered_r' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(dered_r) > 0 AND stddev_pop(conc_r) > 0 THEN corr(dered_r, conc_r) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'dered_z' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(dered_z) > 0 THEN corr(dered_i, dered_z) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'g_r' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(g_r) > 0 THEN corr(dered_i, g_r) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'u_g' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(u_g) > 0 THEN corr(dered_i, u_g) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'r_i' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(r_i) > 0 THEN corr(dered_i, r_i) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'i_z' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(i_z) > 0 THEN corr(dered_i, i_z) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'log_expRad_r' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(log_expRad_r) > 0 THEN corr(dered_i, log_expRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'log_deVRad_r' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(log_deVRad_r) > 0 THEN corr(dered_i, log_deVRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(dered_i, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(dered_i, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(dered_i, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(dered_i, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'dered_i' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(dered_i) > 0 AND stddev_pop(conc_r) > 0 THEN corr(dered_i, conc_r) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'g_r' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(g_r) > 0 THEN corr(dered_z, g_r) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'u_g' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(u_g) > 0 THEN corr(dered_z, u_g) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'r_i' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(r_i) > 0 THEN corr(dered_z, r_i) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'i_z' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(i_z) > 0 THEN corr(dered_z, i_z) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'log_expRad_r' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(log_expRad_r) > 0 THEN corr(dered_z, log_expRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'log_deVRad_r' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(log_deVRad_r) > 0 THEN corr(dered_z, log_deVRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(dered_z, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(dered_z, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(dered_z, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(dered_z, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'dered_z' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(dered_z) > 0 AND stddev_pop(conc_r) > 0 THEN corr(dered_z, conc_r) END AS r FROM t
  UNION ALL SELECT 'g_r' AS a, 'u_g' AS b, CASE WHEN stddev_pop(g_r) > 0 AND stddev_pop(u_g) > 0 THEN corr(g_r, u_g) END AS r FROM t
  UNION ALL SELECT 'g_r' AS a, 'r_i' AS b, CASE WHEN stddev_pop(g_r) > 0 AND stddev_pop(r_i) > 0 THEN corr(g_r, r_i) END AS r FROM t
  UNION ALL SELECT 'g_r' AS a, 'i_z' AS b, CASE WHEN stddev_pop(g_r) > 0 AND stddev_pop(i_z) > 0 THEN corr(g_r, i_z) END AS r FROM t
  UNION ALL SELECT 'g_r' AS a, 'log_expRad_r' AS b, CASE WHEN stddev_pop(g_r) > 0 AND stddev_pop(log_expRad_r) > 0 THEN corr(g_r, log_expRad_r) END AS r FROM t
  UNION ALL SELECT 'g_r' AS a, 'log_deVRad_r' AS b, CASE WHEN stddev_pop(g_r) > 0 AND stddev_pop(log_deVRad_r) > 0 THEN corr(g_r, log_deVRad_r) END AS r FROM t
  UNION ALL SELECT 'g_r' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(g_r) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(g_r, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'g_r' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(g_r) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(g_r, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'g_r' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(g_r) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(g_r, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'g_r' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(g_r) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(g_r, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'g_r' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(g_r) > 0 AND stddev_pop(conc_r) > 0 THEN corr(g_r, conc_r) END AS r FROM t
  UNION ALL SELECT 'u_g' AS a, 'r_i' AS b, CASE WHEN stddev_pop(u_g) > 0 AND stddev_pop(r_i) > 0 THEN corr(u_g, r_i) END AS r FROM t
  UNION ALL SELECT 'u_g' AS a, 'i_z' AS b, CASE WHEN stddev_pop(u_g) > 0 AND stddev_pop(i_z) > 0 THEN corr(u_g, i_z) END AS r FROM t
  UNION ALL SELECT 'u_g' AS a, 'log_expRad_r' AS b, CASE WHEN stddev_pop(u_g) > 0 AND stddev_pop(log_expRad_r) > 0 THEN corr(u_g, log_expRad_r) END AS r FROM t
  UNION ALL SELECT 'u_g' AS a, 'log_deVRad_r' AS b, CASE WHEN stddev_pop(u_g) > 0 AND stddev_pop(log_deVRad_r) > 0 THEN corr(u_g, log_deVRad_r) END AS r FROM t
  UNION ALL SELECT 'u_g' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(u_g) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(u_g, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'u_g' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(u_g) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(u_g, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'u_g' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(u_g) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(u_g, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'u_g' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(u_g) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(u_g, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'u_g' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(u_g) > 0 AND stddev_pop(conc_r) > 0 THEN corr(u_g, conc_r) END AS r FROM t
  UNION ALL SELECT 'r_i' AS a, 'i_z' AS b, CASE WHEN stddev_pop(r_i) > 0 AND stddev_pop(i_z) > 0 THEN corr(r_i, i_z) END AS r FROM t
  UNION ALL SELECT 'r_i' AS a, 'log_expRad_r' AS b, CASE WHEN stddev_pop(r_i) > 0 AND stddev_pop(log_expRad_r) > 0 THEN corr(r_i, log_expRad_r) END AS r FROM t
  UNION ALL SELECT 'r_i' AS a, 'log_deVRad_r' AS b, CASE WHEN stddev_pop(r_i) > 0 AND stddev_pop(log_deVRad_r) > 0 THEN corr(r_i, log_deVRad_r) END AS r FROM t
  UNION ALL SELECT 'r_i' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(r_i) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(r_i, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'r_i' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(r_i) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(r_i, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'r_i' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(r_i) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(r_i, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'r_i' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(r_i) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(r_i, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'r_i' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(r_i) > 0 AND stddev_pop(conc_r) > 0 THEN corr(r_i, conc_r) END AS r FROM t
  UNION ALL SELECT 'i_z' AS a, 'log_expRad_r' AS b, CASE WHEN stddev_pop(i_z) > 0 AND stddev_pop(log_expRad_r) > 0 THEN corr(i_z, log_expRad_r) END AS r FROM t
  UNION ALL SELECT 'i_z' AS a, 'log_deVRad_r' AS b, CASE WHEN stddev_pop(i_z) > 0 AND stddev_pop(log_deVRad_r) > 0 THEN corr(i_z, log_deVRad_r) END AS r FROM t
  UNION ALL SELECT 'i_z' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(i_z) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(i_z, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'i_z' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(i_z) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(i_z, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'i_z' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(i_z) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(i_z, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'i_z' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(i_z) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(i_z, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'i_z' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(i_z) > 0 AND stddev_pop(conc_r) > 0 THEN corr(i_z, conc_r) END AS r FROM t
  UNION ALL SELECT 'log_expRad_r' AS a, 'log_deVRad_r' AS b, CASE WHEN stddev_pop(log_expRad_r) > 0 AND stddev_pop(log_deVRad_r) > 0 THEN corr(log_expRad_r, log_deVRad_r) END AS r FROM t
  UNION ALL SELECT 'log_expRad_r' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(log_expRad_r) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(log_expRad_r, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'log_expRad_r' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(log_expRad_r) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(log_expRad_r, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'log_expRad_r' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(log_expRad_r) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(log_expRad_r, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'log_expRad_r' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(log_expRad_r) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(log_expRad_r, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'log_expRad_r' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(log_expRad_r) > 0 AND stddev_pop(conc_r) > 0 THEN corr(log_expRad_r, conc_r) END AS r FROM t
  UNION ALL SELECT 'log_deVRad_r' AS a, 'log_petroRad_r' AS b, CASE WHEN stddev_pop(log_deVRad_r) > 0 AND stddev_pop(log_petroRad_r) > 0 THEN corr(log_deVRad_r, log_petroRad_r) END AS r FROM t
  UNION ALL SELECT 'log_deVRad_r' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(log_deVRad_r) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(log_deVRad_r, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'log_deVRad_r' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(log_deVRad_r) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(log_deVRad_r, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'log_deVRad_r' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(log_deVRad_r) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(log_deVRad_r, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'log_deVRad_r' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(log_deVRad_r) > 0 AND stddev_pop(conc_r) > 0 THEN corr(log_deVRad_r, conc_r) END AS r FROM t
  UNION ALL SELECT 'log_petroRad_r' AS a, 'log_petroR50_r' AS b, CASE WHEN stddev_pop(log_petroRad_r) > 0 AND stddev_pop(log_petroR50_r) > 0 THEN corr(log_petroRad_r, log_petroR50_r) END AS r FROM t
  UNION ALL SELECT 'log_petroRad_r' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(log_petroRad_r) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(log_petroRad_r, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'log_petroRad_r' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(log_petroRad_r) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(log_petroRad_r, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'log_petroRad_r' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(log_petroRad_r) > 0 AND stddev_pop(conc_r) > 0 THEN corr(log_petroRad_r, conc_r) END AS r FROM t
  UNION ALL SELECT 'log_petroR50_r' AS a, 'log_petroR90_r' AS b, CASE WHEN stddev_pop(log_petroR50_r) > 0 AND stddev_pop(log_petroR90_r) > 0 THEN corr(log_petroR50_r, log_petroR90_r) END AS r FROM t
  UNION ALL SELECT 'log_petroR50_r' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(log_petroR50_r) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(log_petroR50_r, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'log_petroR50_r' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(log_petroR50_r) > 0 AND stddev_pop(conc_r) > 0 THEN corr(log_petroR50_r, conc_r) END AS r FROM t
  UNION ALL SELECT 'log_petroR90_r' AS a, 'fracDeV_r' AS b, CASE WHEN stddev_pop(log_petroR90_r) > 0 AND stddev_pop(fracDeV_r) > 0 THEN corr(log_petroR90_r, fracDeV_r) END AS r FROM t
  UNION ALL SELECT 'log_petroR90_r' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(log_petroR90_r) > 0 AND stddev_pop(conc_r) > 0 THEN corr(log_petroR90_r, conc_r) END AS r FROM t
  UNION ALL SELECT 'fracDeV_r' AS a, 'conc_r' AS b, CASE WHEN stddev_pop(fracDeV_r) > 0 AND stddev_pop(conc_r) > 0 THEN corr(fracDeV_r, conc_r) END AS r FROM t
), both_ways AS (
  SELECT a, b, r FROM c UNION ALL SELECT b, a, r FROM c
  UNION ALL SELECT 'dered_u', 'dered_u', 1.0
  UNION ALL SELECT 'dered_g', 'dered_g', 1.0
  UNION ALL SELECT 'dered_r', 'dered_r', 1.0
  UNION ALL SELECT 'dered_i', 'dered_i', 1.0
  UNION ALL SELECT 'dered_z', 'dered_z', 1.0
  UNION ALL SELECT 'g_r', 'g_r', 1.0
  UNION ALL SELECT 'u_g', 'u_g', 1.0
  UNION ALL SELECT 'r_i', 'r_i', 1.0
  UNION ALL SELECT 'i_z', 'i_z', 1.0
  UNION ALL SELECT 'log_expRad_r', 'log_expRad_r', 1.0
  UNION ALL SELECT 'log_deVRad_r', 'log_deVRad_r', 1.0
  UNION ALL SELECT 'log_petroRad_r', 'log_petroRad_r', 1.0
  UNION ALL SELECT 'log_petroR50_r', 'log_petroR50_r', 1.0
  UNION ALL SELECT 'log_petroR90_r', 'log_petroR90_r', 1.0
  UNION ALL SELECT 'fracDeV_r', 'fracDeV_r', 1.0
  UNION ALL SELECT 'conc_r', 'conc_r', 1.0
)
SELECT a AS feature_a, b AS feature_b, abs(r) AS abs_r FROM both_ways
