-- with: _txn_long
SELECT floor(_time / 3600)::BIGINT AS bucket, "column", count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS missing
FROM v GROUP BY ALL
