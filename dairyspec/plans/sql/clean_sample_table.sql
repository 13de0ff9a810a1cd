-- Imputed, filtered, recoded and bucketed samples with their packed spectrum.
WITH imp AS (
WITH i AS (
WITH b AS (
  SELECT sample_id, dim,
         CASE WHEN isnan(milkweightlbs) THEN NULL ELSE milkweightlbs END AS my,
         CASE WHEN isnan(cells) THEN NULL ELSE cells END AS scc,
         row_number() OVER (PARTITION BY dim ORDER BY sample_id) AS pos
  FROM milk_samples
), n AS (
  SELECT *,
    last_value(CASE WHEN my IS NOT NULL THEN pos END IGNORE NULLS) OVER up AS my_pp,
    last_value(my IGNORE NULLS) OVER up AS my_pv,
    first_value(CASE WHEN my IS NOT NULL THEN pos END IGNORE NULLS) OVER dn AS my_np,
    first_value(my IGNORE NULLS) OVER dn AS my_nv,
    last_value(CASE WHEN scc IS NOT NULL THEN pos END IGNORE NULLS) OVER up AS sc_pp,
    last_value(scc IGNORE NULLS) OVER up AS sc_pv,
    first_value(CASE WHEN scc IS NOT NULL THEN pos END IGNORE NULLS) OVER dn AS sc_np,
    first_value(scc IGNORE NULLS) OVER dn AS sc_nv
  FROM b
  WINDOW up AS (PARTITION BY dim ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         dn AS (PARTITION BY dim ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT sample_id, dim,
  CASE WHEN dim IS NULL OR my IS NOT NULL THEN my
       WHEN my_pv IS NULL THEN NULL
       WHEN my_nv IS NULL THEN my_pv
       ELSE my_pv + (my_nv - my_pv) * (pos - my_pp) / (my_np - my_pp) END AS milkweightlbs,
  CASE WHEN dim IS NULL OR scc IS NOT NULL THEN scc
       WHEN sc_pv IS NULL THEN NULL
       WHEN sc_nv IS NULL THEN sc_pv
       ELSE sc_pv + (sc_nv - sc_pv) * (pos - sc_pp) / (sc_np - sc_pp) END AS cells
FROM n
), g AS (
  SELECT dim, avg(milkweightlbs) AS gm, avg(cells) AS gc FROM i WHERE dim IS NOT NULL GROUP BY dim
), f AS (
  SELECT i.sample_id, i.dim, coalesce(i.milkweightlbs, g.gm) AS milkweightlbs, coalesce(i.cells, g.gc) AS cells
  FROM i LEFT JOIN g ON i.dim = g.dim
), c AS (SELECT avg(milkweightlbs) AS cm, avg(cells) AS cc FROM f)
SELECT f.sample_id, f.dim, coalesce(f.milkweightlbs, c.cm) AS milkweightlbs, coalesce(f.cells, c.cc) AS cells
FROM f, c

), u AS (
  SELECT * FROM (SELECT sample_id, COLUMNS('^wn_') FROM milk_samples)
  UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^wn_')))
), s AS (
  SELECT sample_id, list(CASE WHEN isnan(v) THEN NULL ELSE v END
                         ORDER BY CAST(replace(substr(col, 4), '_', '.') AS DOUBLE)) AS spectrum
  FROM u GROUP BY sample_id
)
SELECT m.sample_id, m.dim, m.disease, m.disease_in, i.milkweightlbs, i.cells,
  CASE WHEN m.parity > 2 THEN '2+' ELSE CAST(m.parity AS VARCHAR) END AS parity,
  m.totalfa, m.lactose, m.protein,
  CASE WHEN m.disease = 0 THEN 'healthy'
       WHEN m.disease_in > 10 THEN '>10'
       WHEN m.disease_in >= 8 AND m.disease_in <= 10 THEN '10-8'
       WHEN m.disease_in >= 6 AND m.disease_in <= 7 THEN '7-6'
       WHEN m.disease_in >= 4 AND m.disease_in <= 5 THEN '5-4'
       WHEN m.disease_in = 3 THEN '3' WHEN m.disease_in = 2 THEN '2' WHEN m.disease_in = 1 THEN '1'
       ELSE '0' END AS time_group,
  s.spectrum
FROM milk_samples m JOIN imp i ON m.sample_id = i.sample_id JOIN s ON m.sample_id = s.sample_id
WHERE m.parity IS NOT NULL AND m.disease IN (0, 1)
