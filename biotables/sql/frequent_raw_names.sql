WITH files AS (
    SELECT DISTINCT workbook, content FROM workbooks WHERE content IN ('counts_by_date', 'counts_by_sample')
), rows AS (
    SELECT DISTINCT c.workbook, c.sheet_row FROM sheet_cells c JOIN files USING (workbook)
), names AS (
    SELECT DISTINCT c.workbook, c.sheet_row, c.cell AS name FROM sheet_cells c JOIN files f USING (workbook)
    WHERE (f.content = 'counts_by_date' AND c.sheet_col = 6) OR (f.content = 'counts_by_sample' AND c.sheet_col = 1)
), labelled AS (
    SELECT r.workbook, r.sheet_row, n.name FROM rows r LEFT JOIN names n USING (workbook, sheet_row)
)
SELECT name, count(*) AS est_rows FROM labelled GROUP BY name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM labelled)
