-- Orphan and duplicate index counts of the sparse contribution matrix.
WITH c AS (
  SELECT
    (SELECT count(*) FROM matrix_cells) AS n_cells,
    (SELECT count(*) FROM matrix_cells m WHERE NOT EXISTS (SELECT 1 FROM contributors c WHERE c.matrix_row = m.matrix_row)) AS orphan_row_cells,
    (SELECT count(*) FROM matrix_cells m WHERE NOT EXISTS (SELECT 1 FROM recipient_cycles r WHERE r.matrix_col = m.matrix_col)) AS orphan_col_cells,
    (SELECT count(*) FROM (SELECT matrix_row FROM contributors WHERE matrix_row IS NOT NULL GROUP BY matrix_row HAVING count(*) > 1)) AS duplicate_row_ids,
    (SELECT count(*) FROM (SELECT matrix_col FROM recipient_cycles WHERE matrix_col IS NOT NULL GROUP BY matrix_col HAVING count(*) > 1)) AS duplicate_col_ids,
    (SELECT count(*) FROM (SELECT matrix_row, matrix_col FROM matrix_cells GROUP BY matrix_row, matrix_col HAVING count(*) > 1)) AS duplicate_cells
)
SELECT *, orphan_row_cells + orphan_col_cells + duplicate_row_ids + duplicate_col_ids + duplicate_cells = 0 AS aligned
FROM c
