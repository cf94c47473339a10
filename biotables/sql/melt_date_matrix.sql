WITH files AS (
    SELECT DISTINCT workbook FROM workbooks WHERE content = 'counts_by_date'
), cells AS (
    SELECT DISTINCT c.workbook, c.sheet_row, c.sheet_col, c.header, c.cell
    FROM sheet_cells c JOIN files USING (workbook)
    WHERE c.sheet_col >= 11
)
SELECT workbook, sheet_row, sheet_col, header,
       CASE WHEN regexp_full_match(header, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
            THEN DATE '1899-12-30' + TRY_CAST(trunc(TRY_CAST(header AS DOUBLE)) AS INTEGER) END AS sample_date,
       CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
            THEN TRY_CAST(cell AS DOUBLE) END AS density
FROM cells
