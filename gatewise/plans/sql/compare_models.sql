-- with: _positive
, q AS (SELECT s.*, CASE WHEN pos_index = 0 THEN p0 ELSE p1 END AS score FROM s JOIN pos USING (model_id)),
j AS (SELECT a.model_id AS model_a, b.model_id AS model_b, a.y, a.pred AS pred_a, b.pred AS pred_b, a.score AS score_a, b.score AS score_b
      FROM q a JOIN q b ON a.txn_id = b.txn_id AND a.model_id < b.model_id),
auc AS (SELECT p.model_a, p.model_b,
          avg(CASE WHEN p.score_a > n.score_a THEN 1.0e0 WHEN p.score_a = n.score_a THEN 0.5e0 ELSE 0.0e0 END) AS roc_auc_a,
          avg(CASE WHEN p.score_b > n.score_b THEN 1.0e0 WHEN p.score_b = n.score_b THEN 0.5e0 ELSE 0.0e0 END) AS roc_auc_b
        FROM (SELECT * FROM j WHERE y = 1) p JOIN (SELECT * FROM j WHERE y = 0) n USING (model_a, model_b) GROUP BY ALL),
c AS (SELECT model_a, model_b, count(*) AS n, count(*) FILTER (WHERE y = 1) AS n_pos,
        count(*) FILTER (WHERE pred_a = pred_b) * 1.0e0 / count(*) AS agreement,
        count(*) FILTER (WHERE pred_a = y) * 1.0e0 / count(*) AS accuracy_a,
        count(*) FILTER (WHERE pred_b = y) * 1.0e0 / count(*) AS accuracy_b,
        count(*) FILTER (WHERE pred_a = y AND pred_b <> y) AS only_a_right,
        count(*) FILTER (WHERE pred_b = y AND pred_a <> y) AS only_b_right
      FROM j GROUP BY ALL)
SELECT c.*, roc_auc_a, roc_auc_b FROM c LEFT JOIN auc USING (model_a, model_b)
