-- Mean and sample sd band per wavenumber over all samples.
WITH u AS (
  UNPIVOT (SELECT COLUMNS('^wn_') FROM milk_samples) ON COLUMNS('^wn_') INTO NAME col VALUE v
), a AS (
  SELECT CAST(replace(substr(col, 4), '_', '.') AS DOUBLE) AS wavenumber,
         count(v) FILTER (WHERE NOT isnan(v)) AS n, avg(v) FILTER (WHERE NOT isnan(v)) AS mean,
         stddev_samp(v) FILTER (WHERE NOT isnan(v)) AS sd
  FROM u GROUP BY col
)
SELECT wavenumber, n::BIGINT AS n, mean, CASE WHEN n >= 2 THEN sd END AS sd,
       mean - CASE WHEN n >= 2 THEN sd END AS low, mean + CASE WHEN n >= 2 THEN sd END AS high
FROM a
