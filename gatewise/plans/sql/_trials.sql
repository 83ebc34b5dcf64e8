-- Trial records, one per study and trial.
WITH t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY study_name, trial_number ORDER BY run_id) AS rn FROM trials) WHERE rn = 1)
