-- with: _trials
, v AS (SELECT * FROM t WHERE value IS NOT NULL),
l AS (SELECT 'hidden_size' AS param, params.hidden_size::VARCHAR AS level, value FROM v
  UNION ALL SELECT 'num_layers', params.num_layers::VARCHAR, value FROM v
  UNION ALL SELECT 'dropout', printf('%.1f', floor(params.dropout * 10) / 10), value FROM v
  UNION ALL SELECT 'learning_rate', '1e' || floor(log10(params.learning_rate))::BIGINT::VARCHAR, value FROM v
  UNION ALL SELECT 'batch_size', params.batch_size::VARCHAR, value FROM v
  UNION ALL SELECT 'num_epochs', params.num_epochs::VARCHAR, value FROM v
  UNION ALL SELECT 'optimizer', params.optimizer, value FROM v),
m AS (SELECT avg(value) AS m FROM v), ss AS (SELECT sum((value - m) * (value - m)) AS ss FROM v, m),
pl AS (SELECT param, level, count(*) AS n, avg(value) AS mean, max(value) AS best FROM l GROUP BY ALL)
SELECT param, level, n, mean, best,
  CASE WHEN ss > 0 THEN sum(n * (mean - m) * (mean - m)) OVER (PARTITION BY param) / ss END AS importance
FROM pl, m, ss
