-- |mean of healthy rows - mean of cases within three days| per wavenumber.
WITH u AS (
  UNPIVOT (SELECT disease, disease_in, COLUMNS('^wn_') FROM milk_samples)
  ON COLUMNS('^wn_') INTO NAME col VALUE v
), a AS (
  SELECT CAST(replace(substr(col, 4), '_', '.') AS DOUBLE) AS wavenumber,
         avg(CASE WHEN disease_in = 'inf'::DOUBLE AND NOT isnan(v) THEN v END) AS mean_h,
         avg(CASE WHEN disease = 1 AND disease_in >= 0 AND disease_in <= 3 AND NOT isnan(v) THEN v END) AS mean_c
  FROM u GROUP BY col
)
SELECT wavenumber, mean_h, mean_c, abs(mean_h - mean_c) AS contrast FROM a
