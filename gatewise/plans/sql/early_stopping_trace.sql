WITH h AS (SELECT DISTINCT ON (study_name, trial_number, epoch) study_name, trial_number, epoch, val_accuracy FROM epoch_history),
a AS (SELECT *, row_number() OVER w AS idx,
        val_accuracy > greatest(coalesce(max(val_accuracy) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0), 0.0) AS improved,
        greatest(max(val_accuracy) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS best_so_far
      FROM h WINDOW w AS (PARTITION BY study_name, trial_number ORDER BY epoch)),
s AS (SELECT *, (idx - coalesce(max(CASE WHEN improved THEN idx END) OVER (PARTITION BY study_name, trial_number ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0))::INTEGER AS stale FROM a)
SELECT study_name, trial_number, epoch, val_accuracy, best_so_far, improved, stale, stale >= 10 AS stop FROM s
