-- Class counts of each outer fit's test and training parts.
WITH t AS (
  SELECT run_id, time_group, feature_type, "repeat", cv_repeat, outer_fold,
         count_if(label = 1) AS test_pos, count_if(label = 0) AS test_neg
  FROM run_holdout_scores GROUP BY ALL
), s AS (
  SELECT run_id, time_group, feature_type, "repeat", cv_repeat,
         count_if(label = 1) AS pos, count_if(label = 0) AS neg
  FROM run_holdout_scores GROUP BY ALL
)
SELECT t.run_id, t.time_group, t.feature_type, t."repeat", t.cv_repeat, t.outer_fold,
  t.test_pos::BIGINT AS test_pos, t.test_neg::BIGINT AS test_neg,
  (s.pos - t.test_pos)::BIGINT AS train_pos, (s.neg - t.test_neg)::BIGINT AS train_neg,
  t.test_pos > 0 AND t.test_neg > 0 AND s.pos - t.test_pos > 0 AND s.neg - t.test_neg > 0 AS valid
FROM t JOIN s USING (run_id, time_group, feature_type, "repeat", cv_repeat)
