-- with: _evaluation
SELECT sp.model_id, sp.txn_id, sp.y AS y_true, sp.pred AS y_pred, sp.score AS prob_pos,
  CASE WHEN best.threshold IS NULL THEN NULL WHEN sp.score >= best.threshold THEN 1 ELSE 0 END AS y_pred_at_best
FROM sp LEFT JOIN best USING (model_id)
