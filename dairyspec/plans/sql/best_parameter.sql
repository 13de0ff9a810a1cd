-- Winning candidate per outer fit: highest mean validation AUC, ties to the smallest value.
WITH c AS (
  SELECT run_id, model, time_group, feature_type, "repeat", cv_repeat, outer_fold, param, param_value,
         CASE WHEN count(val_auc) = count(*) THEN avg(val_auc) END AS mean_val_auc
  FROM run_inner_metrics
  GROUP BY run_id, model, time_group, feature_type, "repeat", cv_repeat, outer_fold, param, param_value
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, time_group, feature_type, "repeat", cv_repeat, outer_fold
                               ORDER BY round(mean_val_auc, 12) DESC NULLS LAST, param_value ASC) AS rn
  FROM c
)
SELECT run_id, model, time_group, feature_type, "repeat", cv_repeat, outer_fold, param,
       param_value AS best_value, mean_val_auc AS best_val_auc
FROM r WHERE rn = 1
