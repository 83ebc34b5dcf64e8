-- with: _feature_long
, bw AS (SELECT CASE WHEN CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END IS NULL THEN NULL WHEN r_V3.hi = r_V3.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END - r_V3.lo) / (r_V3.hi - r_V3.lo)), 19)::INTEGER END AS V3, CASE WHEN CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END IS NULL THEN NULL WHEN r_V4.hi = r_V4.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END - r_V4.lo) / (r_V4.hi - r_V4.lo)), 19)::INTEGER END AS V4, CASE WHEN CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END IS NULL THEN NULL WHEN r_V9.hi = r_V9.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END - r_V9.lo) / (r_V9.hi - r_V9.lo)), 19)::INTEGER END AS V9, CASE WHEN CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END IS NULL THEN NULL WHEN r_V10.hi = r_V10.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END - r_V10.lo) / (r_V10.hi - r_V10.lo)), 19)::INTEGER END AS V10, CASE WHEN CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END IS NULL THEN NULL WHEN r_V11.hi = r_V11.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END - r_V11.lo) / (r_V11.hi - r_V11.lo)), 19)::INTEGER END AS V11, CASE WHEN CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END IS NULL THEN NULL WHEN r_V12.hi = r_V12.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END - r_V12.lo) / (r_V12.hi - r_V12.lo)), 19)::INTEGER END AS V12, CASE WHEN CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END IS NULL THEN NULL WHEN r_V14.hi = r_V14.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END - r_V14.lo) / (r_V14.hi - r_V14.lo)), 19)::INTEGER END AS V14, CASE WHEN CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END IS NULL THEN NULL WHEN r_V16.hi = r_V16.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END - r_V16.lo) / (r_V16.hi - r_V16.lo)), 19)::INTEGER END AS V16, CASE WHEN CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END IS NULL THEN NULL WHEN r_V17.hi = r_V17.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END - r_V17.lo) / (r_V17.hi - r_V17.lo)), 19)::INTEGER END AS V17, CASE WHEN CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END IS NULL THEN NULL WHEN r_V18.hi = r_V18.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END - r_V18.lo) / (r_V18.hi - r_V18.lo)), 19)::INTEGER END AS V18, CASE WHEN CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END IS NULL THEN NULL WHEN r_V21.hi = r_V21.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END - r_V21.lo) / (r_V21.hi - r_V21.lo)), 19)::INTEGER END AS V21, CASE WHEN CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END IS NULL THEN NULL WHEN r_V22.hi = r_V22.lo THEN 0 ELSE least(floor(20 * (CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END - r_V22.lo) / (r_V22.hi - r_V22.lo)), 19)::INTEGER END AS V22 FROM cur
JOIN rng r_V3 ON r_V3."column" = 'V3'
JOIN rng r_V4 ON r_V4."column" = 'V4'
JOIN rng r_V9 ON r_V9."column" = 'V9'
JOIN rng r_V10 ON r_V10."column" = 'V10'
JOIN rng r_V11 ON r_V11."column" = 'V11'
JOIN rng r_V12 ON r_V12."column" = 'V12'
JOIN rng r_V14 ON r_V14."column" = 'V14'
JOIN rng r_V16 ON r_V16."column" = 'V16'
JOIN rng r_V17 ON r_V17."column" = 'V17'
JOIN rng r_V18 ON r_V18."column" = 'V18'
JOIN rng r_V21 ON r_V21."column" = 'V21'
JOIN rng r_V22 ON r_V22."column" = 'V22'),
p AS (SELECT 'V3' AS a, 'V4' AS b, V3 AS bin_a, V4 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V4 IS NOT NULL
UNION ALL SELECT 'V3' AS a, 'V9' AS b, V3 AS bin_a, V9 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V9 IS NOT NULL
UNION ALL SELECT 'V3' AS a, 'V10' AS b, V3 AS bin_a, V10 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V10 IS NOT NULL
UNION ALL SELECT 'V3' AS a, 'V11' AS b, V3 AS bin_a, V11 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V11 IS NOT NULL
UNION ALL SELECT 'V3' AS a, 'V12' AS b, V3 AS bin_a, V12 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V12 IS NOT NULL
UNION ALL SELECT 'V3' AS a, 'V14' AS b, V3 AS bin_a, V14 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V14 IS NOT NULL
UNION ALL SELECT 'V3' AS a, 'V16' AS b, V3 AS bin_a, V16 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V16 IS NOT NULL
UNION ALL SELECT 'V3' AS a, 'V17' AS b, V3 AS bin_a, V17 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V17 IS NOT NULL
UNION ALL SELECT 'V3' AS a, 'V18' AS b, V3 AS bin_a, V18 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V18 IS NOT NULL
UNION ALL SELECT 'V3' AS a, 'V21' AS b, V3 AS bin_a, V21 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V21 IS NOT NULL
UNION ALL SELECT 'V3' AS a, 'V22' AS b, V3 AS bin_a, V22 AS bin_b FROM bw WHERE V3 IS NOT NULL AND V22 IS NOT NULL
UNION ALL SELECT 'V4' AS a, 'V9' AS b, V4 AS bin_a, V9 AS bin_b FROM bw WHERE V4 IS NOT NULL AND V9 IS NOT NULL
UNION ALL SELECT 'V4' AS a, 'V10' AS b, V4 AS bin_a, V10 AS bin_b FROM bw WHERE V4 IS NOT NULL AND V10 IS NOT NULL
UNION ALL SELECT 'V4' AS a, 'V11' AS b, V4 AS bin_a, V11 AS bin_b FROM bw WHERE V4 IS NOT NULL AND V11 IS NOT NULL
UNION ALL SELECT 'V4' AS a, 'V12' AS b, V4 AS bin_a, V12 AS bin_b FROM bw WHERE V4 IS NOT NULL AND V12 IS NOT NULL
UNION ALL SELECT 'V4' AS a, 'V14' AS b, V4 AS bin_a, V14 AS bin_b FROM bw WHERE V4 IS NOT NULL AND V14 IS NOT NULL
UNION ALL SELECT 'V4' AS a, 'V16' AS b, V4 AS bin_a, V16 AS bin_b FROM bw WHERE V4 IS NOT NULL AND V16 IS NOT NULL
UNION ALL SELECT 'V4' AS a, 'V17' AS b, V4 AS bin_a, V17 AS bin_b FROM bw WHERE V4 IS NOT NULL AND V17 IS NOT NULL
UNION ALL SELECT 'V4' AS a, 'V18' AS b, V4 AS bin_a, V18 AS bin_b FROM bw WHERE V4 IS NOT NULL AND V18 IS NOT NULL
UNION ALL SELECT 'V4' AS a, 'V21' AS b, V4 AS bin_a, V21 AS bin_b FROM bw WHERE V4 IS NOT NULL AND V21 IS NOT NULL
UNION ALL SELECT 'V4' AS a, 'V22' AS b, V4 AS bin_a, V22 AS bin_b FROM bw WHERE V4 IS NOT NULL AND V22 IS NOT NULL
UNION ALL SELECT 'V9' AS a, 'V10' AS b, V9 AS bin_a, V10 AS bin_b FROM bw WHERE V9 IS NOT NULL AND V10 IS NOT NULL
UNION ALL SELECT 'V9' AS a, 'V11' AS b, V9 AS bin_a, V11 AS bin_b FROM bw WHERE V9 IS NOT NULL AND V11 IS NOT NULL
UNION ALL SELECT 'V9' AS a, 'V12' AS b, V9 AS bin_a, V12 AS bin_b FROM bw WHERE V9 IS NOT NULL AND V12 IS NOT NULL
UNION ALL SELECT 'V9' AS a, 'V14' AS b, V9 AS bin_a, V14 AS bin_b FROM bw WHERE V9 IS NOT NULL AND V14 IS NOT NULL
UNION ALL SELECT 'V9' AS a, 'V16' AS b, V9 AS bin_a, V16 AS bin_b FROM bw WHERE V9 IS NOT NULL AND V16 IS NOT NULL
UNION ALL SELECT 'V9' AS a, 'V17' AS b, V9 AS bin_a, V17 AS bin_b FROM bw WHERE V9 IS NOT NULL AND V17 IS NOT NULL
UNION ALL SELECT 'V9' AS a, 'V18' AS b, V9 AS bin_a, V18 AS bin_b FROM bw WHERE V9 IS NOT NULL AND V18 IS NOT NULL
UNION ALL SELECT 'V9' AS a, 'V21' AS b, V9 AS bin_a, V21 AS bin_b FROM bw WHERE V9 IS NOT NULL AND V21 IS NOT NULL
UNION ALL SELECT 'V9' AS a, 'V22' AS b, V9 AS bin_a, V22 AS bin_b FROM bw WHERE V9 IS NOT NULL AND V22 IS NOT NULL
UNION ALL SELECT 'V10' AS a, 'V11' AS b, V10 AS bin_a, V11 AS bin_b FROM bw WHERE V10 IS NOT NULL AND V11 IS NOT NULL
UNION ALL SELECT 'V10' AS a, 'V12' AS b, V10 AS bin_a, V12 AS bin_b FROM bw WHERE V10 IS NOT NULL AND V12 IS NOT NULL
UNION ALL SELECT 'V10' AS a, 'V14' AS b, V10 AS bin_a, V14 AS bin_b FROM bw WHERE V10 IS NOT NULL AND V14 IS NOT NULL
UNION ALL SELECT 'V10' AS a, 'V16' AS b, V10 AS bin_a, V16 AS bin_b FROM bw WHERE V10 IS NOT NULL AND V16 IS NOT NULL
UNION ALL SELECT 'V10' AS a, 'V17' AS b, V10 AS bin_a, V17 AS bin_b FROM bw WHERE V10 IS NOT NULL AND V17 IS NOT NULL
UNION ALL SELECT 'V10' AS a, 'V18' AS b, V10 AS bin_a, V18 AS bin_b FROM bw WHERE V10 IS NOT NULL AND V18 IS NOT NULL
UNION ALL SELECT 'V10' AS a, 'V21' AS b, V10 AS bin_a, V21 AS bin_b FROM bw WHERE V10 IS NOT NULL AND V21 IS NOT NULL
UNION ALL SELECT 'V10' AS a, 'V22' AS b, V10 AS bin_a, V22 AS bin_b FROM bw WHERE V10 IS NOT NULL AND V22 IS NOT NULL
UNION ALL SELECT 'V11' AS a, 'V12' AS b, V11 AS bin_a, V12 AS bin_b FROM bw WHERE V11 IS NOT NULL AND V12 IS NOT NULL
UNION ALL SELECT 'V11' AS a, 'V14' AS b, V11 AS bin_a, V14 AS bin_b FROM bw WHERE V11 IS NOT NULL AND V14 IS NOT NULL
UNION ALL SELECT 'V11' AS a, 'V16' AS b, V11 AS bin_a, V16 AS bin_b FROM bw WHERE V11 IS NOT NULL AND V16 IS NOT NULL
UNION ALL SELECT 'V11' AS a, 'V17' AS b, V11 AS bin_a, V17 AS bin_b FROM bw WHERE V11 IS NOT NULL AND V17 IS NOT NULL
UNION ALL SELECT 'V11' AS a, 'V18' AS b, V11 AS bin_a, V18 AS bin_b FROM bw WHERE V11 IS NOT NULL AND V18 IS NOT NULL
UNION ALL SELECT 'V11' AS a, 'V21' AS b, V11 AS bin_a, V21 AS bin_b FROM bw WHERE V11 IS NOT NULL AND V21 IS NOT NULL
UNION ALL SELECT 'V11' AS a, 'V22' AS b, V11 AS bin_a, V22 AS bin_b FROM bw WHERE V11 IS NOT NULL AND V22 IS NOT NULL
UNION ALL SELECT 'V12' AS a, 'V14' AS b, V12 AS bin_a, V14 AS bin_b FROM bw WHERE V12 IS NOT NULL AND V14 IS NOT NULL
UNION ALL SELECT 'V12' AS a, 'V16' AS b, V12 AS bin_a, V16 AS bin_b FROM bw WHERE V12 IS NOT NULL AND V16 IS NOT NULL
UNION ALL SELECT 'V12' AS a, 'V17' AS b, V12 AS bin_a, V17 AS bin_b FROM bw WHERE V12 IS NOT NULL AND V17 IS NOT NULL
UNION ALL SELECT 'V12' AS a, 'V18' AS b, V12 AS bin_a, V18 AS bin_b FROM bw WHERE V12 IS NOT NULL AND V18 IS NOT NULL
UNION ALL SELECT 'V12' AS a, 'V21' AS b, V12 AS bin_a, V21 AS bin_b FROM bw WHERE V12 IS NOT NULL AND V21 IS NOT NULL
UNION ALL SELECT 'V12' AS a, 'V22' AS b, V12 AS bin_a, V22 AS bin_b FROM bw WHERE V12 IS NOT NULL AND V22 IS NOT NULL
UNION ALL SELECT 'V14' AS a, 'V16' AS b, V14 AS bin_a, V16 AS bin_b FROM bw WHERE V14 IS NOT NULL AND V16 IS NOT NULL
UNION ALL SELECT 'V14' AS a, 'V17' AS b, V14 AS bin_a, V17 AS bin_b FROM bw WHERE V14 IS NOT NULL AND V17 IS NOT NULL
UNION ALL SELECT 'V14' AS a, 'V18' AS b, V14 AS bin_a, V18 AS bin_b FROM bw WHERE V14 IS NOT NULL AND V18 IS NOT NULL
UNION ALL SELECT 'V14' AS a, 'V21' AS b, V14 AS bin_a, V21 AS bin_b FROM bw WHERE V14 IS NOT NULL AND V21 IS NOT NULL
UNION ALL SELECT 'V14' AS a, 'V22' AS b, V14 AS bin_a, V22 AS bin_b FROM bw WHERE V14 IS NOT NULL AND V22 IS NOT NULL
UNION ALL SELECT 'V16' AS a, 'V17' AS b, V16 AS bin_a, V17 AS bin_b FROM bw WHERE V16 IS NOT NULL AND V17 IS NOT NULL
UNION ALL SELECT 'V16' AS a, 'V18' AS b, V16 AS bin_a, V18 AS bin_b FROM bw WHERE V16 IS NOT NULL AND V18 IS NOT NULL
UNION ALL SELECT 'V16' AS a, 'V21' AS b, V16 AS bin_a, V21 AS bin_b FROM bw WHERE V16 IS NOT NULL AND V21 IS NOT NULL
UNION ALL SELECT 'V16' AS a, 'V22' AS b, V16 AS bin_a, V22 AS bin_b FROM bw WHERE V16 IS NOT NULL AND V22 IS NOT NULL
UNION ALL SELECT 'V17' AS a, 'V18' AS b, V17 AS bin_a, V18 AS bin_b FROM bw WHERE V17 IS NOT NULL AND V18 IS NOT NULL
UNION ALL SELECT 'V17' AS a, 'V21' AS b, V17 AS bin_a, V21 AS bin_b FROM bw WHERE V17 IS NOT NULL AND V21 IS NOT NULL
UNION ALL SELECT 'V17' AS a, 'V22' AS b, V17 AS bin_a, V22 AS bin_b FROM bw WHERE V17 IS NOT NULL AND V22 IS NOT NULL
UNION ALL SELECT 'V18' AS a, 'V21' AS b, V18 AS bin_a, V21 AS bin_b FROM bw WHERE V18 IS NOT NULL AND V21 IS NOT NULL
UNION ALL SELECT 'V18' AS a, 'V22' AS b, V18 AS bin_a, V22 AS bin_b FROM bw WHERE V18 IS NOT NULL AND V22 IS NOT NULL
UNION ALL SELECT 'V21' AS a, 'V22' AS b, V21 AS bin_a, V22 AS bin_b FROM bw WHERE V21 IS NOT NULL AND V22 IS NOT NULL)
SELECT a, b, bin_a, bin_b, count(*) AS n FROM p GROUP BY ALL
