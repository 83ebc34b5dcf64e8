-- Raw transaction cells in long form: column name, position, value as double
-- (NaN as NULL, timestamps as microseconds).
WITH cols AS (SELECT * FROM (VALUES ('id', 0), ('Time', 1), ('merchant_id', 2), ('V1', 3), ('V2', 4), ('V3', 5), ('V4', 6), ('V5', 7), ('V6', 8), ('V7', 9), ('V8', 10), ('V9', 11), ('V10', 12), ('V11', 13), ('V12', 14), ('V13', 15), ('V14', 16), ('V15', 17), ('V16', 18), ('V17', 19), ('V18', 20), ('V19', 21), ('V20', 22), ('V21', 23), ('V22', 24), ('V23', 25), ('V24', 26), ('V25', 27), ('V26', 28), ('V27', 29), ('V28', 30), ('Amount', 31), ('Class', 32), ('ingested_at', 33)) AS t("column", position)),
long AS (SELECT rid, _time, unnest(names) AS "column", unnest(vals) AS raw
         FROM (SELECT row_number() OVER () AS rid, Time AS _time, ['id', 'Time', 'merchant_id', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount', 'Class', 'ingested_at'] AS names, [id::DOUBLE, Time, merchant_id::DOUBLE, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, Class::DOUBLE, epoch_us(ingested_at)::DOUBLE] AS vals FROM card_txns)),
v AS (SELECT rid, _time, "column", CASE WHEN isnan(raw) THEN NULL ELSE raw END AS value FROM long)
