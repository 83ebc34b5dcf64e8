-- with: _trials
SELECT study_name, trial_number, (generate_subscripts(metrics.train_losses, 1) - 1)::INTEGER AS epoch, unnest(metrics.train_losses) AS train_loss
FROM t WHERE metrics IS NOT NULL
