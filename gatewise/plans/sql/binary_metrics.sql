-- with: _scored
, c AS (SELECT model_id, count(*) AS n, count(*) FILTER (WHERE y = pred) AS ok,
        count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE y <> 1 AND pred = 1) AS fp,
        count(*) FILTER (WHERE y = 1 AND pred <> 1) AS fn FROM s GROUP BY model_id),
m AS (SELECT model_id, ok * 1.0e0 / n AS accuracy,
        coalesce(tp * 1.0e0 / nullif(tp + fp, 0), 0.0e0) AS precision,
        coalesce(tp * 1.0e0 / nullif(tp + fn, 0), 0.0e0) AS recall FROM c)
SELECT model_id, accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0e0) AS f1 FROM m
