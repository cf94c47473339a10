WITH taxa_cells AS (
    SELECT cell AS taxa, workbook, sheet_row FROM sheet_cells WHERE header = 'TAXA'
), first_seen AS (
    SELECT taxa, workbook, sheet_row,
           row_number() OVER (PARTITION BY taxa ORDER BY workbook, sheet_row) AS seen
    FROM taxa_cells
), ordered AS (
    SELECT taxa, row_number() OVER (ORDER BY workbook, sheet_row) AS position
    FROM first_seen WHERE seen = 1
)
SELECT CAST(position AS INTEGER) AS position, taxa FROM ordered WHERE position BETWEEN 20 AND 60
