-- Mean and sample sd per outcome and wavenumber inside the report band.
WITH u AS (
  UNPIVOT (SELECT CASE WHEN disease = 1 THEN 'Disease' ELSE 'Health' END AS outcome, COLUMNS('^wn_')
           FROM milk_samples WHERE disease IS NOT NULL)
  ON COLUMNS('^wn_') INTO NAME col VALUE v
), w AS (
  SELECT outcome, CAST(replace(substr(col, 4), '_', '.') AS DOUBLE) AS wavenumber, v FROM u WHERE NOT isnan(v)
), a AS (
  SELECT outcome, wavenumber, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM w
  WHERE wavenumber > 1000 AND wavenumber < 3000 AND NOT (wavenumber >= 1580 AND wavenumber <= 1700)
  GROUP BY outcome, wavenumber
)
SELECT outcome, wavenumber, n::BIGINT AS n, mean, CASE WHEN n >= 2 THEN sd END AS sd,
       mean - CASE WHEN n >= 2 THEN sd END AS low, mean + CASE WHEN n >= 2 THEN sd END AS high
FROM a
