-- Mean and sample sd at the six peaks for diseased and healthy samples.
WITH u AS (
  UNPIVOT (SELECT disease, wn_2923_87, wn_2854_44, wn_1747_38, wn_1157_20, wn_1542_94, wn_1041_48
           FROM milk_samples WHERE disease IS NOT NULL)
  ON COLUMNS(* EXCLUDE (disease)) INTO NAME col VALUE v
), w AS (SELECT disease, CAST(replace(substr(col, 4), '_', '.') AS DOUBLE) AS wavenumber, v FROM u WHERE NOT isnan(v))
SELECT wavenumber,
  avg(v) FILTER (WHERE disease = 1) AS mean_d, avg(v) FILTER (WHERE disease <> 1) AS mean_h,
  CASE WHEN count(v) FILTER (WHERE disease = 1) >= 2 THEN stddev_samp(v) FILTER (WHERE disease = 1) END AS sd_d,
  CASE WHEN count(v) FILTER (WHERE disease <> 1) >= 2 THEN stddev_samp(v) FILTER (WHERE disease <> 1) END AS sd_h
FROM w GROUP BY wavenumber
