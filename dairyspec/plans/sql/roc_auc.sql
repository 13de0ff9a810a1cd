-- Exact ROC AUC per outer fit by pair counting; ties count one half.
WITH s AS (SELECT * , row_number() OVER () AS rid FROM run_holdout_scores WHERE score IS NOT NULL),
k AS (SELECT DISTINCT run_id, model, time_group, feature_type, "repeat", cv_repeat, outer_fold FROM s),
c AS (
  SELECT run_id, time_group, feature_type, "repeat", cv_repeat, outer_fold,
         count_if(label = 1) AS positives, count_if(label = 0) AS negatives
  FROM s GROUP BY ALL
),
p AS (
  SELECT a.run_id, a.time_group, a.feature_type, a."repeat", a.cv_repeat, a.outer_fold,
         sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS u
  FROM s a JOIN s b ON a.run_id = b.run_id AND a.time_group = b.time_group AND a.feature_type = b.feature_type
    AND a."repeat" = b."repeat" AND a.cv_repeat = b.cv_repeat AND a.outer_fold = b.outer_fold
  WHERE a.label = 1 AND b.label = 0
  GROUP BY ALL
)
SELECT k.run_id, k.model, k.time_group, k.feature_type, k."repeat", k.cv_repeat, k.outer_fold,
       c.positives::BIGINT AS positives, c.negatives::BIGINT AS negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN coalesce(p.u, 0) / (c.positives * c.negatives) END AS auc
FROM k JOIN c USING (run_id, time_group, feature_type, "repeat", cv_repeat, outer_fold)
LEFT JOIN p USING (run_id, time_group, feature_type, "repeat", cv_repeat, outer_fold)
