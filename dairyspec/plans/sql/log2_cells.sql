-- Base-2 log of the cell count; NULL for missing, NaN or non-positive counts.
SELECT sample_id, cells,
       CASE WHEN cells IS NOT NULL AND NOT isnan(cells) AND cells > 0 THEN log2(cells) END AS log2_cells
FROM milk_samples
