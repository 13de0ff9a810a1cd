-- Interpolation within dim, then each remaining gap takes its dim group's mean.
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
)
SELECT i.sample_id, i.dim,
       coalesce(i.milkweightlbs, g.gm) AS milkweightlbs,
       coalesce(i.cells, g.gc) AS cells
FROM i LEFT JOIN g ON i.dim = g.dim
