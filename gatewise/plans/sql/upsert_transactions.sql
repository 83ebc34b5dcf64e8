WITH valid AS (
  SELECT * FROM card_txns
  WHERE Time >= 0 AND Time < 1209600 AND (Class IS NULL OR Class IN (0, 1)) AND NOT (V1 IS NULL AND V2 IS NULL AND V3 IS NULL AND V4 IS NULL AND V5 IS NULL AND V6 IS NULL AND V7 IS NULL AND V8 IS NULL AND V9 IS NULL AND V10 IS NULL AND V11 IS NULL AND V12 IS NULL AND V13 IS NULL AND V14 IS NULL AND V15 IS NULL AND V16 IS NULL AND V17 IS NULL AND V18 IS NULL AND V19 IS NULL AND V20 IS NULL AND V21 IS NULL AND V22 IS NULL AND V23 IS NULL AND V24 IS NULL AND V25 IS NULL AND V26 IS NULL AND V27 IS NULL AND V28 IS NULL)
), r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS versions FROM valid),
ch AS (SELECT id, count(DISTINCT Class) > 1 AS class_changed FROM valid GROUP BY id)
SELECT r.id, Time, merchant_id, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, Class, ingested_at, versions, class_changed
FROM r JOIN ch USING (id) WHERE rn = 1
