WITH f AS (SELECT model_id, unnest(feature_names) AS "column", (generate_subscripts(feature_names, 1) - 1)::INTEGER AS position,
  'feature' AS role FROM model_bundles
  UNION ALL SELECT model_id, label_col, len(feature_names)::INTEGER, 'label' FROM model_bundles)
SELECT model_id, position, "column", role, "column" IN (SELECT column_name FROM (DESCRIBE card_txns)) AS in_source FROM f
