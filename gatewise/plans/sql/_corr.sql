-- with: _current
, wide AS (SELECT row_number() OVER () AS rid, ['Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount', 'Class'] AS names, [CASE WHEN isnan(Time::DOUBLE) THEN NULL ELSE Time::DOUBLE END, CASE WHEN isnan(V1::DOUBLE) THEN NULL ELSE V1::DOUBLE END, CASE WHEN isnan(V2::DOUBLE) THEN NULL ELSE V2::DOUBLE END, CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END, CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END, CASE WHEN isnan(V5::DOUBLE) THEN NULL ELSE V5::DOUBLE END, CASE WHEN isnan(V6::DOUBLE) THEN NULL ELSE V6::DOUBLE END, CASE WHEN isnan(V7::DOUBLE) THEN NULL ELSE V7::DOUBLE END, CASE WHEN isnan(V8::DOUBLE) THEN NULL ELSE V8::DOUBLE END, CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END, CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END, CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END, CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END, CASE WHEN isnan(V13::DOUBLE) THEN NULL ELSE V13::DOUBLE END, CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END, CASE WHEN isnan(V15::DOUBLE) THEN NULL ELSE V15::DOUBLE END, CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END, CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END, CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END, CASE WHEN isnan(V19::DOUBLE) THEN NULL ELSE V19::DOUBLE END, CASE WHEN isnan(V20::DOUBLE) THEN NULL ELSE V20::DOUBLE END, CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END, CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END, CASE WHEN isnan(V23::DOUBLE) THEN NULL ELSE V23::DOUBLE END, CASE WHEN isnan(V24::DOUBLE) THEN NULL ELSE V24::DOUBLE END, CASE WHEN isnan(V25::DOUBLE) THEN NULL ELSE V25::DOUBLE END, CASE WHEN isnan(V26::DOUBLE) THEN NULL ELSE V26::DOUBLE END, CASE WHEN isnan(V27::DOUBLE) THEN NULL ELSE V27::DOUBLE END, CASE WHEN isnan(V28::DOUBLE) THEN NULL ELSE V28::DOUBLE END, CASE WHEN isnan(Amount::DOUBLE) THEN NULL ELSE Amount::DOUBLE END, CASE WHEN isnan(Class::DOUBLE) THEN NULL ELSE Class::DOUBLE END] AS vals FROM cur),
long AS (SELECT rid, unnest(names) AS name, unnest(vals) AS v, unnest(range(0, 31)) AS pos FROM wide),
pairs AS (SELECT x.name AS a, y.name AS b, x.pos AS i, y.pos AS j, x.v AS va, y.v AS vb
          FROM long x JOIN long y USING (rid) WHERE x.v IS NOT NULL AND y.v IS NOT NULL),
corr AS (SELECT a, b, i, j, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(va) < max(va) AND min(vb) < max(vb)
       THEN CASE WHEN i = j THEN 1.0e0 ELSE greatest(-1.0e0, least(1.0e0, corr(va, vb))) END END AS r
  FROM pairs GROUP BY a, b, i, j
  UNION ALL
  SELECT x.name, y.name, x.pos, y.pos, 0, NULL FROM (SELECT DISTINCT name, pos FROM long) x, (SELECT DISTINCT name, pos FROM long) y
  WHERE NOT EXISTS (SELECT 1 FROM long p JOIN long q USING (rid) WHERE p.name = x.name AND q.name = y.name AND p.v IS NOT NULL AND q.v IS NOT NULL))
