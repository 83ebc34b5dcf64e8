-- with: _scored
SELECT model_id, count(*) AS n, avg(CASE WHEN y = pred THEN 1.0e0 ELSE 0.0e0 END) AS accuracy,
       count(*) FILTER (WHERE y = 1) AS support_pos, count(*) FILTER (WHERE y = 0) AS support_neg
FROM s GROUP BY model_id
