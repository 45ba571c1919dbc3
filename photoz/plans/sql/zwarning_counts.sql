-- Distinct spectra per (class, zWarning) and the distinct objects they name.
WITH s AS (SELECT * FROM spec_obj QUALIFY row_number() OVER (PARTITION BY specObjID) = 1)
SELECT class, zWarning, count(*) AS n, count(DISTINCT CASE WHEN bestObjID <> 0 THEN bestObjID END) AS n_objects
FROM s GROUP BY class, zWarning
