-- with: _txn_long
, m AS (SELECT "column", min(value) AS mn FROM v GROUP BY "column")
SELECT "column", count(value) AS count,
  any_value(m.mn) + sum(value - m.mn) / count(value) AS mean,
  sqrt(greatest((sum((value - m.mn) * (value - m.mn)) - sum(value - m.mn) * sum(value - m.mn) / count(value))
       / nullif(count(value) - 1, 0), 0)) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM v JOIN m USING ("column") WHERE "column" <> 'ingested_at' GROUP BY "column"
