-- with: _scored
, d AS (SELECT model_id, p1 AS score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY ALL),
t AS (SELECT model_id, sum(pos) AS P, sum(neg) AS N, count(*) AS D FROM d GROUP BY model_id HAVING sum(pos) > 0 AND sum(neg) > 0),
c AS (SELECT d.model_id, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, P,
        (row_number() OVER (PARTITION BY d.model_id ORDER BY score) - 1)::INTEGER AS point
      FROM d JOIN t USING (model_id) WINDOW w AS (PARTITION BY d.model_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_id, point, score AS threshold, tp * 1.0e0 / (tp + fp) AS precision, tp * 1.0e0 / P AS recall FROM c
UNION ALL SELECT model_id, D::INTEGER, NULL, 1.0e0, 0.0e0 FROM t
