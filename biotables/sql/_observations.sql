files AS (
    SELECT DISTINCT workbook, ids_workbook, station_code FROM workbooks WHERE content = 'counts_by_date'
), date_cells AS (
    SELECT DISTINCT c.workbook, c.sheet_row, c.sheet_col, c.header, c.cell
    FROM sheet_cells c WHERE c.workbook IN (SELECT workbook FROM files)
), labels AS (
    SELECT workbook, sheet_row,
           max(CASE WHEN sheet_col = 6 THEN cell END) AS taxa,
           max(CASE WHEN sheet_col = 9 THEN cell END) AS stage
    FROM date_cells WHERE sheet_col IN (6, 9) GROUP BY ALL
), melted AS (
    SELECT workbook, sheet_row, sheet_col,
           CASE WHEN regexp_full_match(header, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN DATE '1899-12-30' + TRY_CAST(trunc(TRY_CAST(header AS DOUBLE)) AS INTEGER) END AS sample_date,
           CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN TRY_CAST(cell AS DOUBLE) END AS density
    FROM date_cells WHERE sheet_col >= 11
), {{clean_ids}}, obs_pos AS (
    SELECT m.workbook, i.event_id AS eventID, m.sample_date AS eventDate,
           l.taxa AS scientificName, m.density AS individualCount, l.stage AS lifeStage,
           i.net, i.fixative,
           min(m.sheet_row * 100000 + m.sheet_col) AS first_pos
    FROM melted m
    JOIN files f USING (workbook)
    LEFT JOIN labels l USING (workbook, sheet_row)
    LEFT JOIN clean_ids i ON i.ids_workbook = f.ids_workbook AND i.sample_date IS NOT DISTINCT FROM m.sample_date
    GROUP BY ALL
), obs AS (
    SELECT workbook, eventID, eventDate, scientificName, individualCount, lifeStage, net, fixative FROM obs_pos
)
