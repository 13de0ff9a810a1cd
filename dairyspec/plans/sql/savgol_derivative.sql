-- Savitzky-Golay first derivative (window 7, quadratic) along the default band.
WITH u AS (
  SELECT * FROM (SELECT sample_id, COLUMNS('^wn_') FROM milk_samples)
  UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^wn_')))
), w AS (
  SELECT sample_id, CAST(replace(substr(col, 4), '_', '.') AS DOUBLE) AS w,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM u
), b AS (
  SELECT sample_id, list(v ORDER BY w) AS x FROM w WHERE w >= 1000 AND w <= 3000 AND NOT (w >= 1580 AND w <= 1700) AND NOT (w >= 1800 AND w <= 2800) GROUP BY sample_id
)
SELECT sample_id, list_transform(range(1, len(x) + 1), lambda i: CASE
  WHEN i = 1 THEN ((-39) * x[1 + 0] + (-6) * x[1 + 1] + (15) * x[1 + 2] + (24) * x[1 + 3] + (21) * x[1 + 4] + (6) * x[1 + 5] + (-21) * x[1 + 6]) / 84.0
  WHEN i = 2 THEN ((-29) * x[1 + 0] + (-6) * x[1 + 1] + (9) * x[1 + 2] + (16) * x[1 + 3] + (15) * x[1 + 4] + (6) * x[1 + 5] + (-11) * x[1 + 6]) / 84.0
  WHEN i = 3 THEN ((-19) * x[1 + 0] + (-6) * x[1 + 1] + (3) * x[1 + 2] + (8) * x[1 + 3] + (9) * x[1 + 4] + (6) * x[1 + 5] + (-1) * x[1 + 6]) / 84.0
  WHEN i = len(x) - 2 THEN ((1) * x[len(x) - 6 + 0] + (-6) * x[len(x) - 6 + 1] + (-9) * x[len(x) - 6 + 2] + (-8) * x[len(x) - 6 + 3] + (-3) * x[len(x) - 6 + 4] + (6) * x[len(x) - 6 + 5] + (19) * x[len(x) - 6 + 6]) / 84.0
  WHEN i = len(x) - 1 THEN ((11) * x[len(x) - 6 + 0] + (-6) * x[len(x) - 6 + 1] + (-15) * x[len(x) - 6 + 2] + (-16) * x[len(x) - 6 + 3] + (-9) * x[len(x) - 6 + 4] + (6) * x[len(x) - 6 + 5] + (29) * x[len(x) - 6 + 6]) / 84.0
  WHEN i = len(x) - 0 THEN ((21) * x[len(x) - 6 + 0] + (-6) * x[len(x) - 6 + 1] + (-21) * x[len(x) - 6 + 2] + (-24) * x[len(x) - 6 + 3] + (-15) * x[len(x) - 6 + 4] + (6) * x[len(x) - 6 + 5] + (39) * x[len(x) - 6 + 6]) / 84.0
  ELSE ((-3) * x[i + -3] + (-2) * x[i + -2] + (-1) * x[i + -1] + (1) * x[i + 1] + (2) * x[i + 2] + (3) * x[i + 3]) / 28.0 END) AS derivative
FROM b
