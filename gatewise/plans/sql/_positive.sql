-- with: _scored
, aucs AS (
  SELECT p.model_id,
    avg(CASE WHEN p.p0 > n.p0 THEN 1.0e0 WHEN p.p0 = n.p0 THEN 0.5e0 ELSE 0.0e0 END) AS auc_col0,
    avg(CASE WHEN p.p1 > n.p1 THEN 1.0e0 WHEN p.p1 = n.p1 THEN 0.5e0 ELSE 0.0e0 END) AS auc_col1
  FROM (SELECT * FROM s WHERE y = 1) p JOIN (SELECT * FROM s WHERE y = 0) n USING (model_id) GROUP BY p.model_id),
pos AS (SELECT DISTINCT model_id, CASE WHEN auc_col0 > auc_col1 THEN 0 ELSE 1 END AS pos_index FROM s LEFT JOIN aucs USING (model_id))
