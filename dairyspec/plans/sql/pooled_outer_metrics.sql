-- Pooled held-out metrics per resample: AUC on scores and on predictions, acc, sen, spc.
WITH s AS (SELECT * FROM run_holdout_scores),
c AS (
  SELECT run_id, model, time_group, feature_type, "repeat", count(*)::BIGINT AS rows,
    count_if(label = prediction)::DOUBLE / count(*) AS acc,
    CASE WHEN count_if(label = 1) > 0 THEN count_if(label = 1 AND prediction = 1)::DOUBLE / count_if(label = 1) END AS sen,
    CASE WHEN count_if(label = 0) > 0 THEN count_if(label = 0 AND prediction = 0)::DOUBLE / count_if(label = 0) END AS spc
  FROM s GROUP BY ALL
),
sc AS (
  SELECT run_id, time_group, feature_type, "repeat",
         count_if(label = 1 AND score IS NOT NULL) AS p, count_if(label = 0 AND score IS NOT NULL) AS n,
         count_if(label = 1) AS pp, count_if(label = 0) AS nn
  FROM s GROUP BY ALL
),
u AS (
  SELECT a.run_id, a.time_group, a.feature_type, a."repeat",
    sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS us,
    sum(CASE WHEN a.prediction > b.prediction THEN 1.0 WHEN a.prediction = b.prediction THEN 0.5 ELSE 0 END) AS up
  FROM s a JOIN s b USING (run_id, time_group, feature_type, "repeat")
  WHERE a.label = 1 AND b.label = 0
  GROUP BY ALL
),
us AS (
  SELECT a.run_id, a.time_group, a.feature_type, a."repeat",
    sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS us
  FROM s a JOIN s b USING (run_id, time_group, feature_type, "repeat")
  WHERE a.label = 1 AND b.label = 0 AND a.score IS NOT NULL AND b.score IS NOT NULL
  GROUP BY ALL
)
SELECT c.run_id, c.model, c.time_group, c.feature_type, c."repeat", c.rows,
  CASE WHEN sc.p > 0 AND sc.n > 0 THEN coalesce(us.us, 0) / (sc.p * sc.n) END AS auc_score,
  CASE WHEN sc.pp > 0 AND sc.nn > 0 THEN coalesce(u.up, 0) / (sc.pp * sc.nn) END AS auc_prediction,
  c.acc, c.sen, c.spc
FROM c JOIN sc USING (run_id, time_group, feature_type, "repeat")
LEFT JOIN u USING (run_id, time_group, feature_type, "repeat")
LEFT JOIN us USING (run_id, time_group, feature_type, "repeat")
