WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id, txn_id ORDER BY scored_at DESC) AS rn FROM score_log) WHERE rn = 1
), ids AS (SELECT DISTINCT id FROM card_txns)
SELECT model_id, txn_id, CASE WHEN id IS NULL THEN 'unknown_transaction' ELSE 'failed' END AS issue, scored_at
FROM last LEFT JOIN ids ON id = txn_id WHERE id IS NULL OR probs IS NULL
UNION ALL
SELECT 'gru_ln_h16_l2', id, 'unscored', NULL FROM ids
WHERE id NOT IN (SELECT txn_id FROM score_log WHERE model_id = 'gru_ln_h16_l2')
