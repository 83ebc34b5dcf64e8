-- with: _trials
SELECT study_name, trial_number, state, value, params.hidden_size, params.num_layers, params.dropout, params.learning_rate,
  params.batch_size, params.num_epochs, params.optimizer, metrics.val_accuracy, metrics.val_precision, metrics.val_recall,
  metrics.val_f1, metrics.val_loss, metrics.epochs_trained,
  CASE WHEN metrics IS NOT NULL THEN len(metrics.train_losses) END::INTEGER AS n_losses,
  CASE WHEN metrics IS NOT NULL THEN metrics.train_losses[-1] END AS final_train_loss,
  (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s,
  coalesce(state = 'FAIL' OR (value = 0.0 AND metrics IS NULL), false) AS failed
FROM t
