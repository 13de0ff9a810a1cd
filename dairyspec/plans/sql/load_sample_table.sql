-- The sample table with its wavenumber columns packed into one ascending spectrum.
WITH u AS (
  SELECT * FROM (SELECT sample_id, COLUMNS('^wn_') FROM milk_samples)
  UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^wn_')))
), s AS (
  SELECT sample_id, list(CASE WHEN isnan(v) THEN NULL ELSE v END
                         ORDER BY CAST(replace(substr(col, 4), '_', '.') AS DOUBLE)) AS spectrum
  FROM u GROUP BY sample_id
)
SELECT m.sample_id, m.vial, m.herd_code, m.cow_id, m.test_time, m.dim, m.disease, CASE WHEN isnan(m.disease_in) THEN NULL ELSE m.disease_in END AS disease_in,
  CASE WHEN isnan(m.milkweightlbs) THEN NULL ELSE m.milkweightlbs END AS milkweightlbs, CASE WHEN isnan(m.cells) THEN NULL ELSE m.cells END AS cells, m.parity, CASE WHEN isnan(m.totalfa) THEN NULL ELSE m.totalfa END AS totalfa, CASE WHEN isnan(m.lactose) THEN NULL ELSE m.lactose END AS lactose, CASE WHEN isnan(m.protein) THEN NULL ELSE m.protein END AS protein,
  CASE WHEN isnan(m.conductivity) THEN NULL ELSE m.conductivity END AS conductivity, m.day_group, s.spectrum
FROM milk_samples m JOIN s ON m.sample_id = s.sample_id
