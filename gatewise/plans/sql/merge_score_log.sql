WITH last AS (SELECT *, count(*) OVER (PARTITION BY model_id, txn_id) AS attempts,
                     row_number() OVER (PARTITION BY model_id, txn_id ORDER BY scored_at DESC) AS rn FROM score_log)
SELECT model_id, txn_id, scored_at, probs, probs[2] AS prob1, attempts,
       txn_id IN (SELECT id FROM card_txns) AS known_txn
FROM last WHERE rn = 1
