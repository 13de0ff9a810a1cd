-- One row per sample and spectral column, with the channel's position on the axis.
WITH u AS (
  SELECT * FROM (SELECT sample_id, COLUMNS('^wn_') FROM milk_samples)
  UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^wn_')))
), w AS (
  SELECT sample_id, CAST(replace(substr(col, 4), '_', '.') AS DOUBLE) AS wavenumber,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS value FROM u
)
SELECT sample_id, CAST(dense_rank() OVER (ORDER BY wavenumber) - 1 AS INTEGER) AS pos, wavenumber, value FROM w
