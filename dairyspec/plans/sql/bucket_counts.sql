-- Cleaned samples per lead-time bucket, ranked by count then label.
WITH c AS (
  SELECT CASE WHEN disease = 0 THEN 'healthy'
       WHEN disease_in > 10 THEN '>10'
       WHEN disease_in >= 8 AND disease_in <= 10 THEN '10-8'
       WHEN disease_in >= 6 AND disease_in <= 7 THEN '7-6'
       WHEN disease_in >= 4 AND disease_in <= 5 THEN '5-4'
       WHEN disease_in = 3 THEN '3' WHEN disease_in = 2 THEN '2' WHEN disease_in = 1 THEN '1'
       ELSE '0' END AS time_group
  FROM milk_samples WHERE disease IN (0, 1) AND parity IS NOT NULL
)
SELECT time_group, count(*)::BIGINT AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, time_group ASC) AS INTEGER) AS rank
FROM c GROUP BY time_group
