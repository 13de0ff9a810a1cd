-- Central first difference along the default band.
WITH u AS (
  SELECT * FROM (SELECT sample_id, COLUMNS('^wn_') FROM milk_samples)
  UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^wn_')))
), w AS (
  SELECT sample_id, CAST(replace(substr(col, 4), '_', '.') AS DOUBLE) AS w,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM u
), b AS (
  SELECT sample_id, list(v ORDER BY w) AS x FROM w WHERE w >= 1000 AND w <= 3000 AND NOT (w >= 1580 AND w <= 1700) AND NOT (w >= 1800 AND w <= 2800) GROUP BY sample_id
)
SELECT sample_id, list_transform(range(1, len(x) - 1), lambda i: (x[i + 2] - x[i]) / 2.0) AS difference FROM b
