-- with: _current
, fl AS (SELECT 'V3' AS "column", CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V4' AS "column", CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V9' AS "column", CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V10' AS "column", CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V11' AS "column", CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V12' AS "column", CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V14' AS "column", CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V16' AS "column", CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V17' AS "column", CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V18' AS "column", CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V21' AS "column", CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END AS v FROM cur
UNION ALL SELECT 'V22' AS "column", CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END AS v FROM cur),
rng AS (SELECT "column", min(v) AS lo, max(v) AS hi FROM fl GROUP BY "column"),
fb AS (SELECT fl."column", v, CASE WHEN hi = lo THEN 0 ELSE least(floor(20 * (v - lo) / (hi - lo)), 19)::INTEGER END AS bin
       FROM fl JOIN rng USING ("column") WHERE v IS NOT NULL)
