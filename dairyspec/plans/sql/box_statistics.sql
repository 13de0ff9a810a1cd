-- Quartiles, whiskers, outlier count and mean of yield and log2 cell count per report group.
WITH r AS (
  SELECT CASE WHEN disease_in = 'inf'::DOUBLE THEN 'healthy'
         WHEN disease_in > 10 AND disease_in <= 30 THEN '>10'
         WHEN disease_in >= 8 AND disease_in <= 10 THEN '10-8'
         WHEN disease_in >= 6 AND disease_in <= 7 THEN '7-6'
         WHEN disease_in >= 4 AND disease_in <= 5 THEN '5-4'
         WHEN disease_in = 3 THEN '3' WHEN disease_in = 2 THEN '2'
         WHEN disease_in = 1 THEN '1' WHEN disease_in = 0 THEN '0' END AS report_group, milkweightlbs, cells
  FROM milk_samples
  WHERE disease IS NOT NULL AND disease_in IS NOT NULL AND NOT isnan(disease_in)
    AND milkweightlbs IS NOT NULL AND NOT isnan(milkweightlbs) AND parity IS NOT NULL
    AND cells IS NOT NULL AND NOT isnan(cells) AND conductivity IS NOT NULL AND NOT isnan(conductivity)
), v AS (
  SELECT 'milkweightlbs' AS variable, report_group, milkweightlbs AS value FROM r WHERE report_group IS NOT NULL
  UNION ALL
  SELECT 'log2_cells', report_group, log2(cells) FROM r WHERE report_group IS NOT NULL AND cells > 0
), q AS (
  SELECT variable, report_group, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3, avg(value) AS mean
  FROM v GROUP BY variable, report_group
), f AS (
  SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q
)
SELECT f.variable, f.report_group, f.n::BIGINT AS n, f.q1, f.median, f.q3,
  min(v.value) FILTER (WHERE v.value >= f.lo_f) AS whisker_low,
  max(v.value) FILTER (WHERE v.value <= f.hi_f) AS whisker_high,
  count_if(v.value < f.lo_f OR v.value > f.hi_f)::BIGINT AS outliers, f.mean
FROM f JOIN v USING (variable, report_group)
GROUP BY f.variable, f.report_group, f.n, f.q1, f.median, f.q3, f.mean
