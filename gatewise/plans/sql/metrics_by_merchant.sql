-- with: _scored
, sm AS (SELECT * FROM s WHERE model_id = 'gru_ln_h16_l2'),
auc AS (SELECT p.merchant_id, sum(CASE WHEN p.p1 > n.p1 THEN 1.0e0 WHEN p.p1 = n.p1 THEN 0.5e0 ELSE 0.0e0 END) / count(*) AS roc_auc
        FROM (SELECT * FROM sm WHERE y = 1) p JOIN (SELECT * FROM sm WHERE y = 0) n USING (merchant_id) GROUP BY ALL),
d AS (SELECT merchant_id, p1 AS score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM sm GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY merchant_id) AS P,
             sum(neg) OVER (PARTITION BY merchant_id) AS N
      FROM d WINDOW w AS (PARTITION BY merchant_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ap AS (SELECT merchant_id, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * 1.0e0 / P * tp / (tp + fp)) END AS average_precision
       FROM r GROUP BY merchant_id)
SELECT merchant_id, count(*) AS n, count(*) FILTER (WHERE y = 1) AS n_fraud, avg(CASE WHEN y = pred THEN 1.0e0 ELSE 0.0e0 END) AS accuracy,
       any_value(auc.roc_auc) AS roc_auc, any_value(ap.average_precision) AS average_precision
FROM sm LEFT JOIN auc USING (merchant_id) LEFT JOIN ap USING (merchant_id) GROUP BY merchant_id
