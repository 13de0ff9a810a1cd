-- Absorbance of every sample at the six named peaks, as long rows.
WITH u AS (
  SELECT * FROM (SELECT sample_id, wn_2923_87, wn_2854_44, wn_1747_38, wn_1157_20, wn_1542_94, wn_1041_48
                 FROM milk_samples)
  UNPIVOT INCLUDE NULLS (v FOR col IN (wn_2923_87, wn_2854_44, wn_1747_38, wn_1157_20, wn_1542_94, wn_1041_48))
)
SELECT sample_id, CAST(replace(substr(col, 4), '_', '.') AS DOUBLE) AS wavenumber,
       CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM u
