-- Samples with all six report covariates present (+Infinity counts as present).
SELECT sample_id, disease, disease_in, milkweightlbs, parity, cells, conductivity
FROM milk_samples
WHERE disease IS NOT NULL AND disease_in IS NOT NULL AND NOT isnan(disease_in)
  AND milkweightlbs IS NOT NULL AND NOT isnan(milkweightlbs) AND parity IS NOT NULL
  AND cells IS NOT NULL AND NOT isnan(cells) AND conductivity IS NOT NULL AND NOT isnan(conductivity)
