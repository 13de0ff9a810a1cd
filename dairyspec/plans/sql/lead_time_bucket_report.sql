-- Report lead-time group from days to diagnosis alone, with its display order.
WITH g AS (
  SELECT sample_id, disease_in,
    CASE WHEN disease_in = 'inf'::DOUBLE THEN 'healthy'
         WHEN disease_in > 10 AND disease_in <= 30 THEN '>10'
         WHEN disease_in >= 8 AND disease_in <= 10 THEN '10-8'
         WHEN disease_in >= 6 AND disease_in <= 7 THEN '7-6'
         WHEN disease_in >= 4 AND disease_in <= 5 THEN '5-4'
         WHEN disease_in = 3 THEN '3' WHEN disease_in = 2 THEN '2'
         WHEN disease_in = 1 THEN '1' WHEN disease_in = 0 THEN '0' END AS report_group
  FROM milk_samples
)
SELECT sample_id, disease_in, report_group,
  CAST(CASE report_group WHEN 'healthy' THEN 1 WHEN '>10' THEN 2 WHEN '10-8' THEN 3 WHEN '7-6' THEN 4
       WHEN '5-4' THEN 5 WHEN '3' THEN 6 WHEN '2' THEN 7 WHEN '1' THEN 8 WHEN '0' THEN 9 END AS INTEGER) AS bucket_order
FROM g
