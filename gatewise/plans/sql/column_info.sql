-- with: _txn_long
SELECT c.position::INTEGER AS position, c.column,
  CASE WHEN c.column IN ('id', 'merchant_id') THEN 'bigint' WHEN c.column = 'Class' THEN 'int'
       WHEN c.column = 'ingested_at' THEN 'timestamp' ELSE 'double' END AS type,
  count(v.value) AS non_null
FROM cols c JOIN v USING ("column") GROUP BY ALL
