WITH last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id, txn_id ORDER BY scored_at DESC) AS rn FROM score_log) WHERE rn = 1)
SELECT model_id, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day, least(floor(probs[2] * 20), 19)::INTEGER AS bin, count(*) AS n
FROM last WHERE probs IS NOT NULL GROUP BY ALL
