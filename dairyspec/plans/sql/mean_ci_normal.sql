-- Mean over repeats with a normal interval on the population sd; NULL if any value is NULL.
WITH d AS (SELECT DISTINCT * FROM run_metrics),
l AS (
  SELECT * FROM d UNPIVOT INCLUDE NULLS (value FOR metric IN (auc, acc, sen, spc))
), l2 AS (SELECT run_id, time_group, feature_type, phase, metric, value FROM l),
a AS (
  SELECT run_id, time_group, feature_type, phase, metric, count(*) AS n, count(value) AS nn,
         avg(value) AS m, stddev_pop(value) AS sdp
  FROM l2 GROUP BY ALL
)
SELECT run_id, time_group, feature_type, phase, metric, n::BIGINT AS n,
       CASE WHEN nn = n THEN m END AS mean,
       CASE WHEN nn = n THEN m - 1.96 * sdp / sqrt(n) END AS ci_low,
       CASE WHEN nn = n THEN m + 1.96 * sdp / sqrt(n) END AS ci_up
FROM a
