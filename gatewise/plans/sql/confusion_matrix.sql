-- with: _scored
, labels AS (SELECT DISTINCT model_id, y AS label FROM s UNION SELECT DISTINCT model_id, pred FROM s),
grid AS (SELECT a.model_id, a.label AS actual, b.label AS predicted FROM labels a JOIN labels b USING (model_id)),
cnt AS (SELECT model_id, y AS actual, pred AS predicted, count(*) AS n FROM s GROUP BY ALL),
dense AS (SELECT g.model_id, g.actual, g.predicted, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN cnt c USING (model_id, actual, predicted))
SELECT model_id, actual, predicted, n,
       coalesce(100.0e0 * n / nullif(sum(n) OVER (PARTITION BY model_id, actual), 0), 0.0e0) AS row_pct
FROM dense
