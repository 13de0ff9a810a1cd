-- Vial label from the last path segment, or that segment without dots.
WITH s AS (SELECT path, string_split(path, '/')[-1] AS seg FROM instrument_files)
SELECT path, CASE WHEN regexp_extract(seg, '\.(JM006 [0-9]+)', 1) <> '' THEN regexp_extract(seg, '\.(JM006 [0-9]+)', 1)
                  ELSE replace(seg, '.', '') END AS vial
FROM s
