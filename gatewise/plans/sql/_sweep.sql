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

, t AS (SELECT k / 100.0e0 AS threshold FROM range(1, 100) AS r(k)),
both_classes AS (SELECT model_id FROM s GROUP BY model_id HAVING count(DISTINCT y) = 2),
c AS (SELECT s.model_id, t.threshold,
        count(*) FILTER (WHERE y = 1 AND p1 >= threshold) AS tp, count(*) FILTER (WHERE y = 0 AND p1 >= threshold) AS fp,
        count(*) FILTER (WHERE y = 1 AND p1 < threshold) AS fn, count(*) FILTER (WHERE y = 0 AND p1 < threshold) AS tn
      FROM s JOIN both_classes USING (model_id) CROSS JOIN t GROUP BY ALL),
m AS (SELECT *, coalesce(tp * 1.0e0 / nullif(tp + fp, 0), 0.0e0) AS p1_, coalesce(tp * 1.0e0 / nullif(tp + fn, 0), 0.0e0) AS r1_,
             coalesce(tn * 1.0e0 / nullif(tn + fn, 0), 0.0e0) AS p0_, coalesce(tn * 1.0e0 / nullif(tn + fp, 0), 0.0e0) AS r0_ FROM c)
, sweep AS (SELECT model_id, threshold,
       (coalesce(2 * p1_ * r1_ / nullif(p1_ + r1_, 0), 0.0e0) * (tp + fn) + coalesce(2 * p0_ * r0_ / nullif(p0_ + r0_, 0), 0.0e0) * (tn + fp))
         / (tp + fp + fn + tn) AS f1_weighted,
       p1_ AS precision, r1_ AS recall, (tp + tn) * 1.0e0 / (tp + fp + fn + tn) AS accuracy
FROM m)
