-- Parity-class indicator over the sorted classes present among modelled rows.
WITH r AS (
  SELECT sample_id, CASE WHEN parity > 2 THEN '2+' ELSE CAST(parity AS VARCHAR) END AS parity_group
  FROM milk_samples WHERE parity IS NOT NULL AND disease IN (0, 1)
), l AS (SELECT list(DISTINCT parity_group ORDER BY parity_group) AS levels FROM r)
SELECT sample_id, parity_group, levels,
       list_transform(levels, lambda lv: CASE WHEN lv = parity_group THEN 1.0 ELSE 0.0 END) AS indicator
FROM r, l
