-- Each spectrum cut to the three band presets, ascending wavenumber.
WITH u AS (
  SELECT * FROM (SELECT sample_id, COLUMNS('^wn_') FROM milk_samples)
  UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^wn_')))
), w AS (
  SELECT sample_id, CAST(replace(substr(col, 4), '_', '.') AS DOUBLE) AS w,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM u
), p AS (SELECT * FROM (VALUES ('original'), ('rmR4'), ('report')) t(preset))
SELECT sample_id, preset, list(w ORDER BY w) AS wavenumbers, list(v ORDER BY w) AS spectrum
FROM w, p
WHERE (preset = 'original' AND w >= 1000 AND w <= 3000 AND NOT (w >= 1580 AND w <= 1700) AND NOT (w >= 1800 AND w <= 2800))
   OR (preset = 'rmR4' AND w >= 1000 AND w <= 3000 AND NOT (w >= 1580 AND w <= 1700))
   OR (preset = 'report' AND w > 1000 AND w < 3000 AND NOT (w >= 1580 AND w <= 1700))
GROUP BY sample_id, preset
