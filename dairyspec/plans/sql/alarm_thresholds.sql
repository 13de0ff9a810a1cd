WITH keyed AS (
  SELECT run_id, model, time_group, feature_type, label, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
  FROM run_holdout_scores
), totals AS (
  SELECT run_id, model, time_group, feature_type,
         count(*) FILTER (score IS NOT NULL AND label = 1) AS cases, count(*) FILTER (score IS NOT NULL AND label = 0) AS controls
  FROM keyed GROUP BY ALL
), alarms AS (
  SELECT DISTINCT run_id, model, time_group, feature_type, score,
         count(*) FILTER (label = 1) OVER w AS caught, count(*) FILTER (label = 0) OVER w AS false_alarms
  FROM keyed WHERE score IS NOT NULL
  WINDOW w AS (PARTITION BY run_id, model, time_group, feature_type ORDER BY score DESC RANGE UNBOUNDED PRECEDING)
), allowed AS (
  SELECT t.*, p.max_false_pct, a.score, a.caught, a.false_alarms,
         row_number() OVER (PARTITION BY t.run_id, t.model, t.time_group, t.feature_type, p.max_false_pct
                            ORDER BY a.caught DESC NULLS LAST, a.score DESC) AS place
  FROM totals t CROSS JOIN (VALUES (1), (5), (10)) p(max_false_pct)
  LEFT JOIN alarms a ON a.run_id = t.run_id AND a.model = t.model AND a.time_group = t.time_group AND a.feature_type = t.feature_type
                    AND a.caught > 0 AND 100 * a.false_alarms <= p.max_false_pct * t.controls
)
SELECT run_id, model, time_group, feature_type, max_false_pct, cases, controls,
       CASE WHEN cases > 0 AND controls > 0 THEN score END AS threshold,
       CASE WHEN cases > 0 AND controls > 0 THEN coalesce(caught, 0) END AS caught,
       CASE WHEN cases > 0 AND controls > 0 THEN coalesce(false_alarms, 0) END AS false_alarms,
       CASE WHEN cases > 0 AND controls > 0 THEN coalesce(caught, 0) / cases END AS sensitivity
FROM allowed WHERE place = 1
