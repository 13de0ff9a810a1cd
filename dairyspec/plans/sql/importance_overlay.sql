-- Mean spectrum rescaled onto each model's importance scale.
WITH u AS (
  SELECT * FROM (SELECT COLUMNS('^wn_') FROM milk_samples) UNPIVOT (v FOR col IN (COLUMNS('^wn_')))
), s AS (
  SELECT round(CAST(replace(substr(col, 4), '_', '.') AS DOUBLE), 2) AS w2, avg(v) FILTER (WHERE NOT isnan(v)) AS mean_abs
  FROM u GROUP BY col
), i AS (
  SELECT model, wavenumber, round(wavenumber, 2) AS w2, avg(importance) AS importance
  FROM run_importance WHERE time_group IN ('3', '2', '1', '0') GROUP BY model, wavenumber
), j AS (
  SELECT i.model, i.wavenumber, i.importance, i.most, s.mean_abs
  FROM (SELECT *, max(importance) OVER (PARTITION BY model) AS most FROM i) i JOIN s USING (w2)
)
SELECT model, wavenumber, importance, mean_abs,
       mean_abs * most / max(mean_abs) OVER (PARTITION BY model) AS scaled
FROM j
