-- Mean inner metrics per candidate; NULL when any fold's value is NULL.
SELECT run_id, model, time_group, feature_type, "repeat", cv_repeat, outer_fold, param, param_value,
  count(*)::BIGINT AS folds,
  CASE WHEN count(train_auc) = count(*) THEN avg(train_auc) END AS train_auc,
  CASE WHEN count(train_acc) = count(*) THEN avg(train_acc) END AS train_acc,
  CASE WHEN count(train_sen) = count(*) THEN avg(train_sen) END AS train_sen,
  CASE WHEN count(train_spc) = count(*) THEN avg(train_spc) END AS train_spc,
  CASE WHEN count(val_auc) = count(*) THEN avg(val_auc) END AS val_auc,
  CASE WHEN count(val_acc) = count(*) THEN avg(val_acc) END AS val_acc,
  CASE WHEN count(val_sen) = count(*) THEN avg(val_sen) END AS val_sen,
  CASE WHEN count(val_spc) = count(*) THEN avg(val_spc) END AS val_spc
FROM run_inner_metrics
GROUP BY run_id, model, time_group, feature_type, "repeat", cv_repeat, outer_fold, param, param_value
