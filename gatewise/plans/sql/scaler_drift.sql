-- with: _feature_long
, sc AS (SELECT model_id, unnest(scaler, recursive := true) FROM model_bundles),
dl AS (SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V3' AS feature, CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V4' AS feature, CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V9' AS feature, CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V10' AS feature, CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V11' AS feature, CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V12' AS feature, CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V14' AS feature, CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V16' AS feature, CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V17' AS feature, CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V18' AS feature, CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V21' AS feature, CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END AS v FROM cur
UNION ALL SELECT CAST(TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT) AS DATE) AS day, 'V22' AS feature, CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END AS v FROM cur)
SELECT sc.model_id, dl.day, dl.feature, count(v) AS n, count(*) FILTER (WHERE v < sc.min) AS n_below, count(*) FILTER (WHERE v > sc.max) AS n_above,
  CASE WHEN count(v) > 0 THEN (count(*) FILTER (WHERE v < sc.min) + count(*) FILTER (WHERE v > sc.max)) * 1.0e0 / count(v) END AS share_out
FROM dl JOIN sc ON sc.feature = dl.feature GROUP BY ALL
