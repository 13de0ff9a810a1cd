-- Row count and missing count (NULL, or NaN in floating columns) of every column.
WITH cells AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM milk_samples)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(*)::BIGINT AS rows,
       count_if(v IS NULL OR lower(v) = 'nan')::BIGINT AS missing
FROM cells
GROUP BY column_name
