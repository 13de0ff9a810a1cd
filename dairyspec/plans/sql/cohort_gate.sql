-- Case and matched-control counts per case bucket, and whether the cohort is kept.
WITH c AS (SELECT sample_id, dim, CASE WHEN disease = 0 THEN 'healthy'
       WHEN disease_in > 10 THEN '>10'
       WHEN disease_in >= 8 AND disease_in <= 10 THEN '10-8'
       WHEN disease_in >= 6 AND disease_in <= 7 THEN '7-6'
       WHEN disease_in >= 4 AND disease_in <= 5 THEN '5-4'
       WHEN disease_in = 3 THEN '3' WHEN disease_in = 2 THEN '2' WHEN disease_in = 1 THEN '1'
       ELSE '0' END AS time_group FROM milk_samples WHERE disease IN (0, 1) AND parity IS NOT NULL),
cases AS (SELECT time_group, count(*) AS n FROM c WHERE time_group <> 'healthy' GROUP BY time_group),
dims AS (SELECT DISTINCT time_group, dim FROM c WHERE time_group <> 'healthy' AND dim IS NOT NULL),
hd AS (SELECT DISTINCT dim FROM c WHERE time_group = 'healthy' AND dim IS NOT NULL),
ctrl AS (SELECT time_group, count(*) AS n FROM dims JOIN hd USING (dim) GROUP BY time_group),
b AS (SELECT * FROM (VALUES ('>10'), ('10-8'), ('7-6'), ('5-4'), ('3'), ('2'), ('1'), ('0')) t(time_group)),
j AS (
  SELECT b.time_group, coalesce(cases.n, 0) AS cases, coalesce(ctrl.n, 0) AS controls
  FROM b LEFT JOIN cases USING (time_group) LEFT JOIN ctrl USING (time_group)
)
SELECT time_group, cases::BIGINT AS cases, controls::BIGINT AS controls, (cases + controls)::BIGINT AS rows,
  cases + controls >= 10 AS kept,
  CASE WHEN cases + controls >= 10 THEN NULL WHEN cases + controls = 0 THEN 'empty' ELSE 'too few rows' END AS reason
FROM j
