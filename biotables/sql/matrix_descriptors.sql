WITH files AS (
    SELECT DISTINCT workbook FROM workbooks WHERE content = 'counts_by_date'
), cells AS (
    SELECT DISTINCT c.workbook, c.sheet_row, c.sheet_col, c.cell
    FROM sheet_cells c JOIN files USING (workbook) WHERE c.sheet_col <= 10
)
SELECT workbook, sheet_row,
       max(CASE WHEN sheet_col = 1 THEN cell END) AS phylum_o_subphylum,
       max(CASE WHEN sheet_col = 2 THEN cell END) AS "class",
       max(CASE WHEN sheet_col = 3 THEN cell END) AS "order",
       max(CASE WHEN sheet_col = 4 THEN cell END) AS family,
       max(CASE WHEN sheet_col = 5 THEN cell END) AS genus_subgenus,
       max(CASE WHEN sheet_col = 6 THEN cell END) AS taxa,
       max(CASE WHEN sheet_col = 7 THEN cell END) AS "group",
       max(CASE WHEN sheet_col = 8 THEN cell END) AS size_class,
       max(CASE WHEN sheet_col = 9 THEN cell END) AS stage,
       max(CASE WHEN sheet_col = 10 THEN cell END) AS notes
FROM cells GROUP BY workbook, sheet_row
