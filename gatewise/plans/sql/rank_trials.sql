-- with: _trials
, b AS (SELECT study_name, arg_max(trial_number, (value, -trial_number)) AS best FROM t WHERE value IS NOT NULL GROUP BY study_name)
SELECT study_name, trial_number, value,
  max(value) OVER (PARTITION BY study_name ORDER BY trial_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
  coalesce(trial_number = b.best, false) AS is_best
FROM t LEFT JOIN b USING (study_name)
