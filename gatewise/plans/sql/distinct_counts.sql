-- with: _txn_long
SELECT "column", count(DISTINCT CASE WHEN value = 0 THEN 0.0e0 ELSE value END) AS n_unique FROM v GROUP BY "column"
