-- Parse status, absent-field count and the 11 numeric fields of each distinct request's JSON.
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, tabular FROM requests
), p AS (
  SELECT request_id, tabular, CASE WHEN json_valid(tabular) THEN CAST(tabular AS JSON) END AS j FROM r
), s AS (
  SELECT *,
         CASE WHEN tabular IS NULL THEN 'absent'
              WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'invalid_json'
              WHEN (json_type(j, '$.dered_u') IS NOT NULL AND json_type(j, '$.dered_u') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR (json_type(j, '$.dered_g') IS NOT NULL AND json_type(j, '$.dered_g') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR (json_type(j, '$.dered_r') IS NOT NULL AND json_type(j, '$.dered_r') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR (json_type(j, '$.dered_i') IS NOT NULL AND json_type(j, '$.dered_i') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR (json_type(j, '$.dered_z') IS NOT NULL AND json_type(j, '$.dered_z') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR (json_type(j, '$.expRad_r') IS NOT NULL AND json_type(j, '$.expRad_r') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR (json_type(j, '$.deVRad_r') IS NOT NULL AND json_type(j, '$.deVRad_r') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR (json_type(j, '$.petroRad_r') IS NOT NULL AND json_type(j, '$.petroRad_r') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR (json_type(j, '$.petroR50_r') IS NOT NULL AND json_type(j, '$.petroR50_r') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR (json_type(j, '$.petroR90_r') IS NOT NULL AND json_type(j, '$.petroR90_r') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR (json_type(j, '$.fracDeV_r') IS NOT NULL AND json_type(j, '$.fracDeV_r') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 'invalid_field'
              ELSE 'ok' END AS status
  FROM p
)
SELECT request_id, status,
       CAST(CASE WHEN status = 'ok' THEN (CASE WHEN json_type(j, '$.dered_u') IS NULL OR json_type(j, '$.dered_u') = 'NULL' THEN 1 ELSE 0 END) + (CASE WHEN json_type(j, '$.dered_g') IS NULL OR json_type(j, '$.dered_g') = 'NULL' THEN 1 ELSE 0 END) + (CASE WHEN json_type(j, '$.dered_r') IS NULL OR json_type(j, '$.dered_r') = 'NULL' THEN 1 ELSE 0 END) + (CASE WHEN json_type(j, '$.dered_i') IS NULL OR json_type(j, '$.dered_i') = 'NULL' THEN 1 ELSE 0 END) + (CASE WHEN json_type(j, '$.dered_z') IS NULL OR json_type(j, '$.dered_z') = 'NULL' THEN 1 ELSE 0 END) + (CASE WHEN json_type(j, '$.expRad_r') IS NULL OR json_type(j, '$.expRad_r') = 'NULL' THEN 1 ELSE 0 END) + (CASE WHEN json_type(j, '$.deVRad_r') IS NULL OR json_type(j, '$.deVRad_r') = 'NULL' THEN 1 ELSE 0 END) + (CASE WHEN json_type(j, '$.petroRad_r') IS NULL OR json_type(j, '$.petroRad_r') = 'NULL' THEN 1 ELSE 0 END) + (CASE WHEN json_type(j, '$.petroR50_r') IS NULL OR json_type(j, '$.petroR50_r') = 'NULL' THEN 1 ELSE 0 END) + (CASE WHEN json_type(j, '$.petroR90_r') IS NULL OR json_type(j, '$.petroR90_r') = 'NULL' THEN 1 ELSE 0 END) + (CASE WHEN json_type(j, '$.fracDeV_r') IS NULL OR json_type(j, '$.fracDeV_r') = 'NULL' THEN 1 ELSE 0 END) WHEN status = 'absent' THEN 11 END AS INTEGER) AS n_absent,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.dered_u') AS DOUBLE) END AS dered_u,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.dered_g') AS DOUBLE) END AS dered_g,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.dered_r') AS DOUBLE) END AS dered_r,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.dered_i') AS DOUBLE) END AS dered_i,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.dered_z') AS DOUBLE) END AS dered_z,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.expRad_r') AS DOUBLE) END AS expRad_r,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.deVRad_r') AS DOUBLE) END AS deVRad_r,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.petroRad_r') AS DOUBLE) END AS petroRad_r,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.petroR50_r') AS DOUBLE) END AS petroR50_r,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.petroR90_r') AS DOUBLE) END AS petroR90_r,
       CASE WHEN status = 'ok' THEN CAST(json_extract(j, '$.fracDeV_r') AS DOUBLE) END AS fracDeV_r
FROM s
