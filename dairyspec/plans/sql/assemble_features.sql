-- Full feature vector: scaled covariates, parity indicators and the row-scaled default band.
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

), k AS (
  SELECT m.sample_id, m.disease, i.milkweightlbs, i.cells, CAST(m.dim AS DOUBLE) AS dim, m.totalfa, m.lactose,
         m.protein, CASE WHEN m.parity > 2 THEN '2+' ELSE CAST(m.parity AS VARCHAR) END AS pg
  FROM milk_samples m JOIN imp i ON m.sample_id = i.sample_id
  WHERE m.parity IS NOT NULL AND m.disease IN (0, 1)
), b AS (
  SELECT min(milkweightlbs) AS a1, max(milkweightlbs) AS b1, min(cells) AS a2, max(cells) AS b2,
         min(dim) AS a3, max(dim) AS b3, min(totalfa) AS a4, max(totalfa) AS b4,
         min(lactose) AS a5, max(lactose) AS b5, min(protein) AS a6, max(protein) AS b6,
         list(DISTINCT pg ORDER BY pg) AS levels FROM k
), u AS (
  SELECT * FROM (SELECT sample_id, COLUMNS('^wn_') FROM milk_samples)
  UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^wn_')))
), w AS (
  SELECT sample_id, CAST(replace(substr(col, 4), '_', '.') AS DOUBLE) AS w,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM u
), s AS (
  SELECT sample_id, list(v ORDER BY w) AS x, list(CAST(w AS VARCHAR) ORDER BY w) AS wn FROM w
  WHERE w >= 1000 AND w <= 3000 AND NOT (w >= 1580 AND w <= 1700) AND NOT (w >= 1800 AND w <= 2800)
  GROUP BY sample_id
)
SELECT k.sample_id, CAST(k.disease AS INTEGER) AS label,
  [CASE WHEN b1 = a1 THEN milkweightlbs ELSE (milkweightlbs - a1) / (b1 - a1) END, CASE WHEN b2 = a2 THEN cells ELSE (cells - a2) / (b2 - a2) END, CASE WHEN b3 = a3 THEN dim ELSE (dim - a3) / (b3 - a3) END]
  || list_transform(b.levels, lambda lv: CASE WHEN lv = k.pg THEN 1.0 ELSE 0.0 END)
  || [CASE WHEN b4 = a4 THEN totalfa ELSE (totalfa - a4) / (b4 - a4) END, CASE WHEN b5 = a5 THEN lactose ELSE (lactose - a5) / (b5 - a5) END, CASE WHEN b6 = a6 THEN protein ELSE (protein - a6) / (b6 - a6) END]
  || CASE WHEN list_max(s.x) = list_min(s.x) THEN s.x
          ELSE list_transform(s.x, lambda v: (v - list_min(s.x)) / (list_max(s.x) - list_min(s.x))) END AS features,
  ['milkweightlbs', 'cells', 'dim'] || list_transform(b.levels, lambda lv: 'parity_' || lv)
  || ['totalfa', 'lactose', 'protein'] || s.wn AS names
FROM k JOIN s ON k.sample_id = s.sample_id, b
