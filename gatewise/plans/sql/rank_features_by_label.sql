-- with: _current
, v AS (SELECT 'V1' AS "column", 0 AS pos, CASE WHEN count(CASE WHEN isnan(V1::DOUBLE) THEN NULL ELSE V1::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V1::DOUBLE) THEN NULL ELSE V1::DOUBLE END) < max(CASE WHEN isnan(V1::DOUBLE) THEN NULL ELSE V1::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V1::DOUBLE) THEN NULL ELSE V1::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V1::DOUBLE) THEN NULL ELSE V1::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V1::DOUBLE) THEN NULL ELSE V1::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V2' AS "column", 1 AS pos, CASE WHEN count(CASE WHEN isnan(V2::DOUBLE) THEN NULL ELSE V2::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V2::DOUBLE) THEN NULL ELSE V2::DOUBLE END) < max(CASE WHEN isnan(V2::DOUBLE) THEN NULL ELSE V2::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V2::DOUBLE) THEN NULL ELSE V2::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V2::DOUBLE) THEN NULL ELSE V2::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V2::DOUBLE) THEN NULL ELSE V2::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V3' AS "column", 2 AS pos, CASE WHEN count(CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END) < max(CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V3::DOUBLE) THEN NULL ELSE V3::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V4' AS "column", 3 AS pos, CASE WHEN count(CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END) < max(CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V4::DOUBLE) THEN NULL ELSE V4::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V5' AS "column", 4 AS pos, CASE WHEN count(CASE WHEN isnan(V5::DOUBLE) THEN NULL ELSE V5::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V5::DOUBLE) THEN NULL ELSE V5::DOUBLE END) < max(CASE WHEN isnan(V5::DOUBLE) THEN NULL ELSE V5::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V5::DOUBLE) THEN NULL ELSE V5::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V5::DOUBLE) THEN NULL ELSE V5::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V5::DOUBLE) THEN NULL ELSE V5::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V6' AS "column", 5 AS pos, CASE WHEN count(CASE WHEN isnan(V6::DOUBLE) THEN NULL ELSE V6::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V6::DOUBLE) THEN NULL ELSE V6::DOUBLE END) < max(CASE WHEN isnan(V6::DOUBLE) THEN NULL ELSE V6::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V6::DOUBLE) THEN NULL ELSE V6::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V6::DOUBLE) THEN NULL ELSE V6::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V6::DOUBLE) THEN NULL ELSE V6::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V7' AS "column", 6 AS pos, CASE WHEN count(CASE WHEN isnan(V7::DOUBLE) THEN NULL ELSE V7::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V7::DOUBLE) THEN NULL ELSE V7::DOUBLE END) < max(CASE WHEN isnan(V7::DOUBLE) THEN NULL ELSE V7::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V7::DOUBLE) THEN NULL ELSE V7::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V7::DOUBLE) THEN NULL ELSE V7::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V7::DOUBLE) THEN NULL ELSE V7::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V8' AS "column", 7 AS pos, CASE WHEN count(CASE WHEN isnan(V8::DOUBLE) THEN NULL ELSE V8::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V8::DOUBLE) THEN NULL ELSE V8::DOUBLE END) < max(CASE WHEN isnan(V8::DOUBLE) THEN NULL ELSE V8::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V8::DOUBLE) THEN NULL ELSE V8::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V8::DOUBLE) THEN NULL ELSE V8::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V8::DOUBLE) THEN NULL ELSE V8::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V9' AS "column", 8 AS pos, CASE WHEN count(CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END) < max(CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V9::DOUBLE) THEN NULL ELSE V9::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V10' AS "column", 9 AS pos, CASE WHEN count(CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END) < max(CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V10::DOUBLE) THEN NULL ELSE V10::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V11' AS "column", 10 AS pos, CASE WHEN count(CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END) < max(CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V11::DOUBLE) THEN NULL ELSE V11::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V12' AS "column", 11 AS pos, CASE WHEN count(CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END) < max(CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V12::DOUBLE) THEN NULL ELSE V12::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V13' AS "column", 12 AS pos, CASE WHEN count(CASE WHEN isnan(V13::DOUBLE) THEN NULL ELSE V13::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V13::DOUBLE) THEN NULL ELSE V13::DOUBLE END) < max(CASE WHEN isnan(V13::DOUBLE) THEN NULL ELSE V13::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V13::DOUBLE) THEN NULL ELSE V13::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V13::DOUBLE) THEN NULL ELSE V13::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V13::DOUBLE) THEN NULL ELSE V13::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V14' AS "column", 13 AS pos, CASE WHEN count(CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END) < max(CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V14::DOUBLE) THEN NULL ELSE V14::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V15' AS "column", 14 AS pos, CASE WHEN count(CASE WHEN isnan(V15::DOUBLE) THEN NULL ELSE V15::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V15::DOUBLE) THEN NULL ELSE V15::DOUBLE END) < max(CASE WHEN isnan(V15::DOUBLE) THEN NULL ELSE V15::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V15::DOUBLE) THEN NULL ELSE V15::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V15::DOUBLE) THEN NULL ELSE V15::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V15::DOUBLE) THEN NULL ELSE V15::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V16' AS "column", 15 AS pos, CASE WHEN count(CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END) < max(CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V16::DOUBLE) THEN NULL ELSE V16::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V17' AS "column", 16 AS pos, CASE WHEN count(CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END) < max(CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V17::DOUBLE) THEN NULL ELSE V17::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V18' AS "column", 17 AS pos, CASE WHEN count(CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END) < max(CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V18::DOUBLE) THEN NULL ELSE V18::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V19' AS "column", 18 AS pos, CASE WHEN count(CASE WHEN isnan(V19::DOUBLE) THEN NULL ELSE V19::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V19::DOUBLE) THEN NULL ELSE V19::DOUBLE END) < max(CASE WHEN isnan(V19::DOUBLE) THEN NULL ELSE V19::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V19::DOUBLE) THEN NULL ELSE V19::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V19::DOUBLE) THEN NULL ELSE V19::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V19::DOUBLE) THEN NULL ELSE V19::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V20' AS "column", 19 AS pos, CASE WHEN count(CASE WHEN isnan(V20::DOUBLE) THEN NULL ELSE V20::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V20::DOUBLE) THEN NULL ELSE V20::DOUBLE END) < max(CASE WHEN isnan(V20::DOUBLE) THEN NULL ELSE V20::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V20::DOUBLE) THEN NULL ELSE V20::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V20::DOUBLE) THEN NULL ELSE V20::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V20::DOUBLE) THEN NULL ELSE V20::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V21' AS "column", 20 AS pos, CASE WHEN count(CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END) < max(CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V21::DOUBLE) THEN NULL ELSE V21::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V22' AS "column", 21 AS pos, CASE WHEN count(CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END) < max(CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V22::DOUBLE) THEN NULL ELSE V22::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V23' AS "column", 22 AS pos, CASE WHEN count(CASE WHEN isnan(V23::DOUBLE) THEN NULL ELSE V23::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V23::DOUBLE) THEN NULL ELSE V23::DOUBLE END) < max(CASE WHEN isnan(V23::DOUBLE) THEN NULL ELSE V23::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V23::DOUBLE) THEN NULL ELSE V23::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V23::DOUBLE) THEN NULL ELSE V23::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V23::DOUBLE) THEN NULL ELSE V23::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V24' AS "column", 23 AS pos, CASE WHEN count(CASE WHEN isnan(V24::DOUBLE) THEN NULL ELSE V24::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V24::DOUBLE) THEN NULL ELSE V24::DOUBLE END) < max(CASE WHEN isnan(V24::DOUBLE) THEN NULL ELSE V24::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V24::DOUBLE) THEN NULL ELSE V24::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V24::DOUBLE) THEN NULL ELSE V24::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V24::DOUBLE) THEN NULL ELSE V24::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V25' AS "column", 24 AS pos, CASE WHEN count(CASE WHEN isnan(V25::DOUBLE) THEN NULL ELSE V25::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V25::DOUBLE) THEN NULL ELSE V25::DOUBLE END) < max(CASE WHEN isnan(V25::DOUBLE) THEN NULL ELSE V25::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V25::DOUBLE) THEN NULL ELSE V25::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V25::DOUBLE) THEN NULL ELSE V25::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V25::DOUBLE) THEN NULL ELSE V25::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V26' AS "column", 25 AS pos, CASE WHEN count(CASE WHEN isnan(V26::DOUBLE) THEN NULL ELSE V26::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V26::DOUBLE) THEN NULL ELSE V26::DOUBLE END) < max(CASE WHEN isnan(V26::DOUBLE) THEN NULL ELSE V26::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V26::DOUBLE) THEN NULL ELSE V26::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V26::DOUBLE) THEN NULL ELSE V26::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V26::DOUBLE) THEN NULL ELSE V26::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V27' AS "column", 26 AS pos, CASE WHEN count(CASE WHEN isnan(V27::DOUBLE) THEN NULL ELSE V27::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V27::DOUBLE) THEN NULL ELSE V27::DOUBLE END) < max(CASE WHEN isnan(V27::DOUBLE) THEN NULL ELSE V27::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V27::DOUBLE) THEN NULL ELSE V27::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V27::DOUBLE) THEN NULL ELSE V27::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V27::DOUBLE) THEN NULL ELSE V27::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'V28' AS "column", 27 AS pos, CASE WHEN count(CASE WHEN isnan(V28::DOUBLE) THEN NULL ELSE V28::DOUBLE END) >= 2 AND min(CASE WHEN isnan(V28::DOUBLE) THEN NULL ELSE V28::DOUBLE END) < max(CASE WHEN isnan(V28::DOUBLE) THEN NULL ELSE V28::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(V28::DOUBLE) THEN NULL ELSE V28::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(V28::DOUBLE) THEN NULL ELSE V28::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(V28::DOUBLE) THEN NULL ELSE V28::DOUBLE END, Class::DOUBLE) END AS r FROM lab
UNION ALL SELECT 'Amount' AS "column", 28 AS pos, CASE WHEN count(CASE WHEN isnan(Amount::DOUBLE) THEN NULL ELSE Amount::DOUBLE END) >= 2 AND min(CASE WHEN isnan(Amount::DOUBLE) THEN NULL ELSE Amount::DOUBLE END) < max(CASE WHEN isnan(Amount::DOUBLE) THEN NULL ELSE Amount::DOUBLE END) AND min(Class) FILTER (WHERE CASE WHEN isnan(Amount::DOUBLE) THEN NULL ELSE Amount::DOUBLE END IS NOT NULL) < max(Class) FILTER (WHERE CASE WHEN isnan(Amount::DOUBLE) THEN NULL ELSE Amount::DOUBLE END IS NOT NULL) THEN corr(CASE WHEN isnan(Amount::DOUBLE) THEN NULL ELSE Amount::DOUBLE END, Class::DOUBLE) END AS r FROM lab)
SELECT * FROM (SELECT row_number() OVER (ORDER BY r IS NULL, abs(r) DESC, pos)::INTEGER AS rank, "column", r FROM v) WHERE rank <= 12
