-- with: _scored
, labels AS (SELECT DISTINCT model_id, y AS cls FROM s UNION SELECT DISTINCT model_id, pred FROM s),
st AS (SELECT l.model_id, l.cls,
         (SELECT count(*) FROM s WHERE s.model_id = l.model_id AND s.y = l.cls AND s.pred = l.cls) AS tp,
         (SELECT count(*) FROM s WHERE s.model_id = l.model_id AND s.pred = l.cls) AS npred,
         (SELECT count(*) FROM s WHERE s.model_id = l.model_id AND s.y = l.cls) AS support
       FROM labels l),
pr AS (SELECT *, coalesce(tp * 1.0e0 / nullif(npred, 0), 0.0e0) AS p, coalesce(tp * 1.0e0 / nullif(support, 0), 0.0e0) AS r FROM st),
f AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0.0e0) AS f1 FROM pr)
SELECT model_id, sum(p * support) / sum(support) AS precision_weighted, sum(r * support) / sum(support) AS recall_weighted,
       sum(f1 * support) / sum(support) AS f1_weighted, avg(p) AS precision_macro, avg(r) AS recall_macro, avg(f1) AS f1_macro
FROM f GROUP BY model_id
