-- Scored set shared by the score-log checks: latest score per model and
-- transaction joined to the current label of the transaction.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS rn FROM card_txns) WHERE rn = 1
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id, txn_id ORDER BY scored_at DESC) AS rn FROM score_log) WHERE rn = 1
), s AS (
  SELECT l.model_id, l.txn_id, c.Class AS y,
         CASE WHEN l.probs[2] > l.probs[1] THEN 1 ELSE 0 END AS pred,
         l.probs[1] AS p0, l.probs[2] AS p1, c.merchant_id, c.Time
  FROM last l JOIN cur c ON c.id = l.txn_id
  WHERE l.probs IS NOT NULL AND c.Class IS NOT NULL
)
