-- Per-resample mean of every inner metric over all candidates and folds, NULLs skipped.
SELECT run_id, model, time_group, feature_type, "repeat",
  avg(train_auc) AS train_auc, avg(train_acc) AS train_acc, avg(train_sen) AS train_sen, avg(train_spc) AS train_spc,
  avg(val_auc) AS val_auc, avg(val_acc) AS val_acc, avg(val_sen) AS val_sen, avg(val_spc) AS val_spc
FROM run_inner_metrics
GROUP BY run_id, model, time_group, feature_type, "repeat"
