-- with: _scored
, d AS (SELECT model_id, p1 AS score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY ALL),
t AS (SELECT model_id, sum(pos) AS P, sum(neg) AS N FROM d GROUP BY model_id HAVING sum(pos) > 0 AND sum(neg) > 0),
c AS (SELECT d.model_id, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, P, N
      FROM d JOIN t USING (model_id) WINDOW w AS (PARTITION BY d.model_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
nb AS (SELECT *, lag(tp) OVER w AS tp_prev, lead(tp) OVER w AS tp_next, lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next
       FROM c WINDOW w AS (PARTITION BY model_id ORDER BY score DESC)),
k AS (SELECT * FROM nb WHERE tp_prev IS NULL OR tp_next IS NULL OR tp_next - 2 * tp + tp_prev <> 0 OR fp_next - 2 * fp + fp_prev <> 0)
SELECT model_id, 0 AS point, NULL::DOUBLE AS threshold, 0.0e0 AS fpr, 0.0e0 AS tpr FROM t
UNION ALL
SELECT model_id, (row_number() OVER (PARTITION BY model_id ORDER BY score DESC))::INTEGER AS point, score AS threshold,
       fp * 1.0e0 / N AS fpr, tp * 1.0e0 / P AS tpr FROM k
