-- with: _scored
, sd AS (SELECT *, CAST((TIMESTAMP '2026-03-01 00:00:00' + to_seconds(Time::BIGINT)) AS DATE) AS day FROM s),
auc AS (SELECT p.model_id, p.day, sum(CASE WHEN p.p1 > n.p1 THEN 1.0e0 WHEN p.p1 = n.p1 THEN 0.5e0 ELSE 0.0e0 END) / count(*) AS roc_auc
        FROM (SELECT * FROM sd WHERE y = 1) p JOIN (SELECT * FROM sd WHERE y = 0) n USING (model_id, day) GROUP BY ALL)
SELECT model_id, day, count(*) AS n, avg(CASE WHEN y = 1 THEN 1.0e0 ELSE 0.0e0 END) AS fraud_rate,
       avg(CASE WHEN y = pred THEN 1.0e0 ELSE 0.0e0 END) AS accuracy, any_value(auc.roc_auc) AS roc_auc, avg(p1) AS mean_score
FROM sd LEFT JOIN auc USING (model_id, day) GROUP BY model_id, day
