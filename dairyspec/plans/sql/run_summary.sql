-- Size of each study run and the row counts of its result tables.
WITH m AS (
  SELECT run_id, any_value(model) AS model, count(DISTINCT time_group) AS buckets,
         count(DISTINCT feature_type) AS feature_sets FROM run_metrics GROUP BY run_id
), r AS (SELECT run_id, count(*) AS metric_rows FROM (SELECT DISTINCT * FROM run_metrics) GROUP BY run_id),
i AS (SELECT run_id, count(DISTINCT wavenumber) AS wavenumbers, count(*) AS importance_rows FROM run_importance GROUP BY run_id),
n AS (SELECT run_id, count(*) AS null_rows FROM run_null_metrics GROUP BY run_id)
SELECT m.run_id, m.model, m.buckets::BIGINT AS buckets, m.feature_sets::BIGINT AS feature_sets,
  coalesce(r.metric_rows, 0)::BIGINT AS metric_rows, coalesce(i.wavenumbers, 0)::BIGINT AS wavenumbers,
  coalesce(i.importance_rows, 0)::BIGINT AS importance_rows, coalesce(n.null_rows, 0)::BIGINT AS null_rows
FROM m LEFT JOIN r USING (run_id) LEFT JOIN i USING (run_id) LEFT JOIN n USING (run_id)
