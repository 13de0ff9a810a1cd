-- Permutation p-value of the last repeat's outer metrics against the null rows.
WITH o AS (SELECT DISTINCT * FROM run_metrics WHERE phase = 'outer'),
last AS (SELECT run_id, time_group, feature_type, max("repeat") AS r FROM o GROUP BY ALL),
obs AS (
  SELECT * FROM (SELECT o.run_id, o.time_group, o.feature_type, o.auc, o.acc, o.sen, o.spc FROM o JOIN last
           ON o.run_id = last.run_id AND o.time_group = last.time_group AND o.feature_type = last.feature_type
           AND o."repeat" = last.r)
  UNPIVOT INCLUDE NULLS (observed FOR metric IN (auc, acc, sen, spc))
),
nl AS (
  SELECT * FROM (SELECT run_id, time_group, feature_type, null_auc AS auc, null_acc AS acc, null_sen AS sen, null_spc AS spc
           FROM run_null_metrics)
  UNPIVOT INCLUDE NULLS (v FOR metric IN (auc, acc, sen, spc))
)
SELECT obs.run_id, obs.time_group, obs.feature_type, obs.metric, any_value(obs.observed) AS observed,
  count(nl.v)::BIGINT AS n,
  CASE WHEN any_value(obs.observed) IS NOT NULL
       THEN (count_if(nl.v >= obs.observed) + 1)::DOUBLE / (count(nl.v) + 1) END AS p
FROM obs JOIN nl USING (run_id, time_group, feature_type, metric)
GROUP BY obs.run_id, obs.time_group, obs.feature_type, obs.metric
