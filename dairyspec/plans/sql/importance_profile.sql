-- Importance over the near-diagnosis buckets with band and display index.
WITH a AS (
  SELECT model, wavenumber, count(importance) AS n, avg(importance) AS mean, stddev_samp(importance) AS sd
  FROM run_importance WHERE time_group IN ('3', '2', '1', '0') GROUP BY model, wavenumber
), b AS (
  SELECT *, CASE WHEN wavenumber >= 2800 AND wavenumber <= 3000 THEN '3000-2800'
                 WHEN wavenumber >= 1700 AND wavenumber <= 1800 THEN '1800-1700'
                 WHEN wavenumber >= 1000 AND wavenumber <= 1585 THEN '1585-1000' ELSE 'other' END AS band
  FROM a
)
SELECT model, wavenumber, n::BIGINT AS n, mean, CASE WHEN n >= 2 THEN sd END AS sd, mean > 1 AS above_one, band,
  CAST(row_number() OVER (PARTITION BY model ORDER BY band DESC, wavenumber DESC) AS INTEGER) AS idx
FROM b
