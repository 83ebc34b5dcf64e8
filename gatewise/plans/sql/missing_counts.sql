-- with: _txn_long
SELECT "column", count(*) FILTER (WHERE value IS NULL) AS missing,
  100.0e0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS pct
FROM v GROUP BY "column" HAVING count(*) FILTER (WHERE value IS NULL) > 0
