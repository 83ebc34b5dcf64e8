-- with: _current
SELECT 'V3' AS "column", min(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS min, max(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS max, count(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS n FROM cur
UNION ALL SELECT 'V4' AS "column", min(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS min, max(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS max, count(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS n FROM cur
UNION ALL SELECT 'V9' AS "column", min(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS min, max(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS max, count(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS n FROM cur
UNION ALL SELECT 'V10' AS "column", min(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS min, max(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS max, count(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS n FROM cur
UNION ALL SELECT 'V11' AS "column", min(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS min, max(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS max, count(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS n FROM cur
UNION ALL SELECT 'V12' AS "column", min(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS min, max(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS max, count(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS n FROM cur
UNION ALL SELECT 'V14' AS "column", min(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS min, max(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS max, count(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS n FROM cur
UNION ALL SELECT 'V16' AS "column", min(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS min, max(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS max, count(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS n FROM cur
UNION ALL SELECT 'V17' AS "column", min(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS min, max(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS max, count(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS n FROM cur
UNION ALL SELECT 'V18' AS "column", min(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS min, max(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS max, count(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS n FROM cur
UNION ALL SELECT 'V21' AS "column", min(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS min, max(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS max, count(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS n FROM cur
UNION ALL SELECT 'V22' AS "column", min(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS min, max(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS max, count(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS n FROM cur
