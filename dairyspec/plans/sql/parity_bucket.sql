-- Parity class of every sample with a recorded lactation.
SELECT sample_id, parity,
       CASE WHEN parity > 2 THEN '2+' ELSE CAST(parity AS VARCHAR) END AS parity_group
FROM milk_samples WHERE parity IS NOT NULL
