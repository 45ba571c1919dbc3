WITH dz AS (
  SELECT (pred_HGB - redshift) / (1 + redshift) AS a, (pred_RF - redshift) / (1 + redshift) AS b,
         (pred_MLP - redshift) / (1 + redshift) AS c
  FROM oof_predictions
), per AS (
  SELECT t.threshold, count(*) FILTER (abs(a) > threshold AND abs(b) > threshold AND abs(c) > threshold) AS n_hard,
         count(*) AS n,
         count(*) FILTER (a > threshold AND b > threshold AND c > threshold) AS n_high,
         count(*) FILTER (a < -threshold AND b < -threshold AND c < -threshold) AS n_low
  FROM dz, (VALUES (0.05::DOUBLE), (0.10::DOUBLE), (0.15::DOUBLE)) t(threshold)
  GROUP BY t.threshold
)
SELECT threshold, n_hard, n_hard / n::DOUBLE AS share,
       n_hard / nullif((SELECT n_hard FROM per WHERE threshold = 0.05::DOUBLE), 0)::DOUBLE AS retained, n_high, n_low
FROM per
