-- with: _txn_long
, m AS (SELECT "column", min(value) AS mn FROM v GROUP BY "column"),
s AS (SELECT c.position::INTEGER AS position, c."column",
  CASE WHEN c."column" IN ('id', 'merchant_id') THEN 'bigint' WHEN c."column" = 'Class' THEN 'int'
       WHEN c."column" = 'ingested_at' THEN 'timestamp' ELSE 'double' END AS type,
  CASE WHEN c."column" = 'ingested_at' THEN 'datetime' ELSE 'numeric' END AS type_class,
  count(v.value) AS non_null, count(*) - count(v.value) AS missing,
  count(DISTINCT CASE WHEN value = 0 THEN 0.0e0 ELSE value END) AS n_unique,
  any_value(m.mn) + sum(value - m.mn) / count(value) AS mean,
  sqrt(greatest((sum((value - m.mn) * (value - m.mn)) - sum(value - m.mn) * sum(value - m.mn) / count(value))
       / nullif(count(value) - 1, 0), 0)) AS std,
  min(value) AS min, quantile_cont(value, 0.5) AS p50, max(value) AS max
  FROM cols c JOIN v USING ("column") JOIN m USING ("column") GROUP BY c.position, c."column")
SELECT position, "column", type, type_class, non_null, missing, n_unique,
  CASE WHEN type_class = 'numeric' THEN mean END AS mean, CASE WHEN type_class = 'numeric' THEN std END AS std,
  CASE WHEN type_class = 'numeric' THEN min END AS min, CASE WHEN type_class = 'numeric' THEN p50 END AS p50,
  CASE WHEN type_class = 'numeric' THEN max END AS max
FROM s
