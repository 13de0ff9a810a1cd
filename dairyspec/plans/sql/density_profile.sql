-- Gaussian kernel density at 512 points per variable and report group.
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
), g AS (
  SELECT variable, report_group, count(*) AS n, stddev_samp(value) AS sd,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, min(value) AS lo, max(value) AS hi
  FROM v GROUP BY variable, report_group HAVING count(*) >= 2
), bw AS (
  SELECT *, 0.9 * (CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34) WHEN sd > 0 THEN sd
                        WHEN abs(lo) > 0 THEN abs(lo) ELSE 1.0 END) * pow(n, -0.2) AS h
  FROM g
), grid AS (
  SELECT bw.*, p.point, lo + (p.point - 1) * (hi - lo) / 511.0 AS x FROM bw, range(1, 513) p(point)
)
SELECT grid.variable, grid.report_group, grid.point::INTEGER AS point, grid.x,
  sum(exp(-0.5 * ((grid.x - v.value) / grid.h) * ((grid.x - v.value) / grid.h))) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN v USING (variable, report_group)
GROUP BY grid.variable, grid.report_group, grid.point, grid.x, grid.n, grid.h
