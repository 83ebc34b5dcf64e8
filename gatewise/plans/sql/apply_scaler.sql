-- with: _current
, sc AS (SELECT unnest(scaler, recursive := true) FROM model_bundles WHERE model_id = 'gru_ln_h16_l2')
SELECT id, CASE WHEN CASE WHEN isnan(V3) THEN NULL ELSE V3 END IS NULL THEN NULL WHEN s_V3.max = s_V3.min THEN 0.0e0 ELSE (CASE WHEN isnan(V3) THEN NULL ELSE V3 END - s_V3.min) / (s_V3.max - s_V3.min) END AS V3, CASE WHEN CASE WHEN isnan(V4) THEN NULL ELSE V4 END IS NULL THEN NULL WHEN s_V4.max = s_V4.min THEN 0.0e0 ELSE (CASE WHEN isnan(V4) THEN NULL ELSE V4 END - s_V4.min) / (s_V4.max - s_V4.min) END AS V4, CASE WHEN CASE WHEN isnan(V9) THEN NULL ELSE V9 END IS NULL THEN NULL WHEN s_V9.max = s_V9.min THEN 0.0e0 ELSE (CASE WHEN isnan(V9) THEN NULL ELSE V9 END - s_V9.min) / (s_V9.max - s_V9.min) END AS V9, CASE WHEN CASE WHEN isnan(V10) THEN NULL ELSE V10 END IS NULL THEN NULL WHEN s_V10.max = s_V10.min THEN 0.0e0 ELSE (CASE WHEN isnan(V10) THEN NULL ELSE V10 END - s_V10.min) / (s_V10.max - s_V10.min) END AS V10, CASE WHEN CASE WHEN isnan(V11) THEN NULL ELSE V11 END IS NULL THEN NULL WHEN s_V11.max = s_V11.min THEN 0.0e0 ELSE (CASE WHEN isnan(V11) THEN NULL ELSE V11 END - s_V11.min) / (s_V11.max - s_V11.min) END AS V11, CASE WHEN CASE WHEN isnan(V12) THEN NULL ELSE V12 END IS NULL THEN NULL WHEN s_V12.max = s_V12.min THEN 0.0e0 ELSE (CASE WHEN isnan(V12) THEN NULL ELSE V12 END - s_V12.min) / (s_V12.max - s_V12.min) END AS V12, CASE WHEN CASE WHEN isnan(V14) THEN NULL ELSE V14 END IS NULL THEN NULL WHEN s_V14.max = s_V14.min THEN 0.0e0 ELSE (CASE WHEN isnan(V14) THEN NULL ELSE V14 END - s_V14.min) / (s_V14.max - s_V14.min) END AS V14, CASE WHEN CASE WHEN isnan(V16) THEN NULL ELSE V16 END IS NULL THEN NULL WHEN s_V16.max = s_V16.min THEN 0.0e0 ELSE (CASE WHEN isnan(V16) THEN NULL ELSE V16 END - s_V16.min) / (s_V16.max - s_V16.min) END AS V16, CASE WHEN CASE WHEN isnan(V17) THEN NULL ELSE V17 END IS NULL THEN NULL WHEN s_V17.max = s_V17.min THEN 0.0e0 ELSE (CASE WHEN isnan(V17) THEN NULL ELSE V17 END - s_V17.min) / (s_V17.max - s_V17.min) END AS V17, CASE WHEN CASE WHEN isnan(V18) THEN NULL ELSE V18 END IS NULL THEN NULL WHEN s_V18.max = s_V18.min THEN 0.0e0 ELSE (CASE WHEN isnan(V18) THEN NULL ELSE V18 END - s_V18.min) / (s_V18.max - s_V18.min) END AS V18, CASE WHEN CASE WHEN isnan(V21) THEN NULL ELSE V21 END IS NULL THEN NULL WHEN s_V21.max = s_V21.min THEN 0.0e0 ELSE (CASE WHEN isnan(V21) THEN NULL ELSE V21 END - s_V21.min) / (s_V21.max - s_V21.min) END AS V21, CASE WHEN CASE WHEN isnan(V22) THEN NULL ELSE V22 END IS NULL THEN NULL WHEN s_V22.max = s_V22.min THEN 0.0e0 ELSE (CASE WHEN isnan(V22) THEN NULL ELSE V22 END - s_V22.min) / (s_V22.max - s_V22.min) END AS V22, Class FROM cur
JOIN sc s_V3 ON s_V3.feature = 'V3'
JOIN sc s_V4 ON s_V4.feature = 'V4'
JOIN sc s_V9 ON s_V9.feature = 'V9'
JOIN sc s_V10 ON s_V10.feature = 'V10'
JOIN sc s_V11 ON s_V11.feature = 'V11'
JOIN sc s_V12 ON s_V12.feature = 'V12'
JOIN sc s_V14 ON s_V14.feature = 'V14'
JOIN sc s_V16 ON s_V16.feature = 'V16'
JOIN sc s_V17 ON s_V17.feature = 'V17'
JOIN sc s_V18 ON s_V18.feature = 'V18'
JOIN sc s_V21 ON s_V21.feature = 'V21'
JOIN sc s_V22 ON s_V22.feature = 'V22'
