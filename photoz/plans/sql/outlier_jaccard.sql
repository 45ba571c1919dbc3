-- Intersection over union of each pair of models' outlier sets.
WITH f AS (
  SELECT abs((pred_HGB - redshift) / (1 + redshift)) > 0.05 AS h,
         abs((pred_RF - redshift) / (1 + redshift)) > 0.05 AS r,
         abs((pred_MLP - redshift) / (1 + redshift)) > 0.05 AS m
  FROM oof_predictions
), p AS (
  SELECT 'HGB' AS model_a, 'MLP' AS model_b, count(*) FILTER (WHERE h AND m) AS n_both, count(*) FILTER (WHERE h OR m) AS n_either FROM f
  UNION ALL SELECT 'HGB', 'RF', count(*) FILTER (WHERE h AND r), count(*) FILTER (WHERE h OR r) FROM f
  UNION ALL SELECT 'MLP', 'RF', count(*) FILTER (WHERE m AND r), count(*) FILTER (WHERE m OR r) FROM f
)
SELECT model_a, model_b, n_both, n_either, CASE WHEN n_either > 0 THEN n_both / n_either END AS jaccard FROM p
