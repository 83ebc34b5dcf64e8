-- with: _scored
, early AS (SELECT * FROM s WHERE Time < 604800), late AS (SELECT * FROM s WHERE NOT coalesce(Time < 604800, false)),
aucs AS (
  SELECT p.model_id,
    avg(CASE WHEN p.p0 > n.p0 THEN 1.0e0 WHEN p.p0 = n.p0 THEN 0.5e0 ELSE 0.0e0 END) AS auc_col0,
    avg(CASE WHEN p.p1 > n.p1 THEN 1.0e0 WHEN p.p1 = n.p1 THEN 0.5e0 ELSE 0.0e0 END) AS auc_col1
  FROM (SELECT * FROM early WHERE y = 1) p JOIN (SELECT * FROM early WHERE y = 0) n USING (model_id) GROUP BY p.model_id),
pos AS (SELECT model_id, CASE WHEN auc_col0 > auc_col1 THEN 0 ELSE 1 END AS pos_index FROM aucs),
r AS (SELECT model_id, pos_index, y, CASE WHEN pos_index = 0 THEN p0 ELSE p1 END AS score, true AS choosing FROM early JOIN pos USING (model_id)
      UNION ALL
      SELECT model_id, pos_index, y, CASE WHEN pos_index = 0 THEN p0 ELSE p1 END, false FROM late JOIN pos USING (model_id)),
c AS (SELECT model_id, pos_index, choosing, k / 100.0e0 AS threshold,
        count(*) FILTER (WHERE y = 1 AND score >= k / 100.0e0) AS tp, count(*) FILTER (WHERE y = 0 AND score >= k / 100.0e0) AS fp,
        count(*) FILTER (WHERE y = 1 AND score < k / 100.0e0) AS fn, count(*) FILTER (WHERE y = 0 AND score < k / 100.0e0) AS tn
      FROM r CROSS JOIN range(1, 100) AS g(k) GROUP BY ALL),
m AS (SELECT *, tp + fp + fn + tn AS n,
        (coalesce(2.0e0 * tp / nullif(2 * tp + fp + fn, 0), 0) * (tp + fn) + coalesce(2.0e0 * tn / nullif(2 * tn + fp + fn, 0), 0) * (tn + fp))
          / (tp + fp + fn + tn) AS f1_weighted FROM c),
best AS (SELECT * FROM m WHERE choosing QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY round(f1_weighted, 12) DESC, threshold) = 1)
SELECT t.model_id, t.pos_index, t.threshold, best.f1_weighted AS f1_chosen, t.n, t.f1_weighted,
       coalesce(t.tp * 1.0e0 / nullif(t.tp + t.fp, 0), 0) AS precision, coalesce(t.tp * 1.0e0 / nullif(t.tp + t.fn, 0), 0) AS recall,
       (t.tp + t.tn) * 1.0e0 / t.n AS accuracy
FROM m t JOIN best USING (model_id, threshold) WHERE NOT t.choosing
