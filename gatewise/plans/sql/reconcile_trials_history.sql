-- with: _trials
, h AS (SELECT study_name, trial_number, count(DISTINCT epoch) AS logged_epochs, count(*) AS rows_, max(val_accuracy) AS max_val_accuracy
        FROM epoch_history GROUP BY ALL)
SELECT t.study_name, t.trial_number, t.metrics.epochs_trained AS epochs_trained, coalesce(h.logged_epochs, 0) AS logged_epochs,
  t.metrics.epochs_trained - coalesce(h.logged_epochs, 0) AS missing_epochs, coalesce(h.rows_, 0) - coalesce(h.logged_epochs, 0) AS repeated_rows,
  h.max_val_accuracy, t.value, coalesce(t.value = h.max_val_accuracy, false) AS value_matches
FROM t LEFT JOIN h USING (study_name, trial_number) WHERE t.metrics IS NOT NULL
