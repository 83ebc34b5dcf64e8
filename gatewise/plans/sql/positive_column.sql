-- with: _scored
, a AS (
  SELECT p.model_id,
    sum(CASE WHEN p.p0 > n.p0 THEN 1.0e0 WHEN p.p0 = n.p0 THEN 0.5e0 ELSE 0.0e0 END) / count(*) AS auc_col0,
    sum(CASE WHEN p.p1 > n.p1 THEN 1.0e0 WHEN p.p1 = n.p1 THEN 0.5e0 ELSE 0.0e0 END) / count(*) AS auc_col1
  FROM (SELECT * FROM s WHERE y = 1) p JOIN (SELECT * FROM s WHERE y = 0) n USING (model_id) GROUP BY p.model_id),
m AS (SELECT DISTINCT model_id FROM s)
SELECT m.model_id, a.auc_col0, a.auc_col1,
  CASE WHEN a.auc_col0 IS NOT NULL AND (a.auc_col1 IS NULL OR a.auc_col0 > a.auc_col1) THEN 0 ELSE 1 END AS pos_index
FROM m LEFT JOIN a USING (model_id)
