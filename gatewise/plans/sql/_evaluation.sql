-- with: _scored
-- Per-model evaluation pieces over the scored set: class stats, both AUCs, detected column, AP, sweep, best threshold.
, labels AS (SELECT DISTINCT model_id, y AS cls FROM s UNION SELECT DISTINCT model_id, pred FROM s),
st AS (SELECT l.model_id, l.cls,
         (SELECT count(*) FROM s WHERE s.model_id = l.model_id AND s.y = l.cls AND s.pred = l.cls) AS tp,
         (SELECT count(*) FROM s WHERE s.model_id = l.model_id AND s.pred = l.cls) AS npred,
         (SELECT count(*) FROM s WHERE s.model_id = l.model_id AND s.y = l.cls) AS support
       FROM labels l),
pr AS (SELECT *, coalesce(tp * 1.0e0 / nullif(npred, 0), 0.0e0) AS p, coalesce(tp * 1.0e0 / nullif(support, 0), 0.0e0) AS r FROM st),
f AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0.0e0) AS f1 FROM pr),
avgm AS (SELECT model_id, sum(support) AS n, sum(tp) * 1.0e0 / sum(support) AS accuracy,
           sum(p * support) / sum(support) AS precision_weighted, sum(r * support) / sum(support) AS recall_weighted,
           sum(f1 * support) / sum(support) AS f1_weighted, avg(p) AS precision_macro, avg(r) AS recall_macro, avg(f1) AS f1_macro
         FROM f GROUP BY model_id),
sup AS (SELECT model_id, count(*) FILTER (WHERE y = 1) AS support_pos, count(*) FILTER (WHERE y = 0) AS support_neg FROM s GROUP BY model_id),
a AS (SELECT p.model_id,
    sum(CASE WHEN p.p0 > n.p0 THEN 1.0e0 WHEN p.p0 = n.p0 THEN 0.5e0 ELSE 0.0e0 END) / count(*) AS auc_col0,
    sum(CASE WHEN p.p1 > n.p1 THEN 1.0e0 WHEN p.p1 = n.p1 THEN 0.5e0 ELSE 0.0e0 END) / count(*) AS auc_col1
  FROM (SELECT * FROM s WHERE y = 1) p JOIN (SELECT * FROM s WHERE y = 0) n USING (model_id) GROUP BY p.model_id),
pc AS (SELECT sup.model_id, a.auc_col0, a.auc_col1,
  CASE WHEN a.auc_col0 IS NOT NULL AND (a.auc_col1 IS NULL OR a.auc_col0 > a.auc_col1) THEN 0 ELSE 1 END AS pos_index
  FROM sup LEFT JOIN a USING (model_id)),
sp AS (SELECT s.*, CASE WHEN pc.pos_index = 0 THEN p0 ELSE p1 END AS score FROM s JOIN pc USING (model_id)),
d AS (SELECT model_id, score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM sp GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model_id) AS P,
             sum(neg) OVER (PARTITION BY model_id) AS N
      FROM d WINDOW w AS (PARTITION BY model_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ap AS (SELECT model_id, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * 1.0e0 / P * tp / (tp + fp)) END AS average_precision FROM r GROUP BY model_id),
t AS (SELECT k / 100.0e0 AS threshold FROM range(1, 100) AS r(k)),
bc AS (SELECT model_id FROM sp GROUP BY model_id HAVING count(DISTINCT y) = 2),
c AS (SELECT sp.model_id, t.threshold,
        count(*) FILTER (WHERE y = 1 AND score >= threshold) AS tp, count(*) FILTER (WHERE y = 0 AND score >= threshold) AS fp,
        count(*) FILTER (WHERE y = 1 AND score < threshold) AS fn, count(*) FILTER (WHERE y = 0 AND score < threshold) AS tn
      FROM sp JOIN bc USING (model_id) CROSS JOIN t GROUP BY ALL),
m AS (SELECT *, coalesce(tp * 1.0e0 / nullif(tp + fp, 0), 0.0e0) AS p1_, coalesce(tp * 1.0e0 / nullif(tp + fn, 0), 0.0e0) AS r1_,
             coalesce(tn * 1.0e0 / nullif(tn + fn, 0), 0.0e0) AS p0_, coalesce(tn * 1.0e0 / nullif(tn + fp, 0), 0.0e0) AS r0_ FROM c),
sw AS (SELECT model_id, threshold,
       (coalesce(2 * p1_ * r1_ / nullif(p1_ + r1_, 0), 0.0e0) * (tp + fn) + coalesce(2 * p0_ * r0_ / nullif(p0_ + r0_, 0), 0.0e0) * (tn + fp))
         / (tp + fp + fn + tn) AS f1w, p1_ AS prec, r1_ AS rec, (tp + tn) * 1.0e0 / (tp + fp + fn + tn) AS acc FROM m),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1w DESC, threshold) AS rk FROM sw) WHERE rk = 1)
