-- Model-keep flag and report label of every sample with a disease code.
SELECT sample_id, disease, disease IN (0, 1) AS model_keep,
       CASE WHEN disease = 1 THEN 'Disease' ELSE 'Health' END AS outcome
FROM milk_samples WHERE disease IS NOT NULL
