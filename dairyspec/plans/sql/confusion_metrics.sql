-- acc, sen, spc of each outer fit's held-out predictions; NULL on a zero denominator.
SELECT run_id, model, time_group, feature_type, "repeat", cv_repeat, outer_fold, count(*)::BIGINT AS rows,
  count_if(label = prediction)::DOUBLE / count(*) AS acc,
  CASE WHEN count_if(label = 1) > 0 THEN count_if(label = 1 AND prediction = 1)::DOUBLE / count_if(label = 1) END AS sen,
  CASE WHEN count_if(label = 0) > 0 THEN count_if(label = 0 AND prediction = 0)::DOUBLE / count_if(label = 0) END AS spc
FROM run_holdout_scores
GROUP BY run_id, model, time_group, feature_type, "repeat", cv_repeat, outer_fold
