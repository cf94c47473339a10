WITH files AS (
    SELECT DISTINCT workbook, content FROM workbooks WHERE content IN ('counts_by_date', 'counts_by_sample')
), cells AS (
    SELECT DISTINCT c.workbook, c.sheet_row, c.sheet_col, c.cell, f.content
    FROM sheet_cells c JOIN files f USING (workbook)
), labels AS (
    SELECT workbook, sheet_row,
           max(CASE WHEN sheet_col = CASE WHEN content = 'counts_by_date' THEN 6 ELSE 1 END THEN cell END) AS taxa,
           max(CASE WHEN sheet_col = CASE WHEN content = 'counts_by_date' THEN 9 ELSE 2 END THEN cell END) AS stage
    FROM cells GROUP BY workbook, sheet_row
), groups AS (
    SELECT workbook, taxa, stage, min(sheet_row) AS first_row, count(*) AS n_rows
    FROM labels GROUP BY ALL HAVING count(*) >= 2
), per_col AS (
    SELECT l.workbook, l.taxa, l.stage, c.sheet_col, count(DISTINCT coalesce(c.cell, chr(0))) AS n_texts
    FROM labels l
    JOIN groups g ON g.workbook = l.workbook AND g.taxa IS NOT DISTINCT FROM l.taxa AND g.stage IS NOT DISTINCT FROM l.stage
    JOIN cells c ON c.workbook = l.workbook AND c.sheet_row = l.sheet_row
    WHERE c.sheet_col >= CASE WHEN c.content = 'counts_by_date' THEN 11 ELSE 3 END
    GROUP BY ALL
)
SELECT g.workbook, g.taxa, g.stage, g.first_row, g.n_rows,
       coalesce((SELECT max(n_texts) > 1 FROM per_col p WHERE p.workbook = g.workbook
                 AND p.taxa IS NOT DISTINCT FROM g.taxa AND p.stage IS NOT DISTINCT FROM g.stage), false) AS conflicting
FROM groups g
