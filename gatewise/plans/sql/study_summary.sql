-- with: _trials
, b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY study_name ORDER BY value DESC, trial_number) AS rk FROM t WHERE value IS NOT NULL) WHERE rk = 1)
SELECT t.study_name, count(*) AS n_trials, count(*) FILTER (WHERE t.state = 'COMPLETE') AS n_complete,
  count(*) FILTER (WHERE t.state = 'FAIL' OR (t.value = 0.0 AND t.metrics IS NULL)) AS n_failed,
  any_value(b.trial_number) AS best_trial_number, any_value(b.value) AS best_value,
  any_value(b.params.hidden_size) AS hidden_size, any_value(b.params.num_layers) AS num_layers,
  any_value(b.params.optimizer) AS optimizer, any_value(b.params.learning_rate) AS learning_rate,
  min(t.started_at) AS first_started_at, max(t.finished_at) AS last_finished_at
FROM t LEFT JOIN b USING (study_name) GROUP BY t.study_name
