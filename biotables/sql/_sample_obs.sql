sample_files AS (
    SELECT DISTINCT workbook, ids_workbook, station_code FROM workbooks WHERE content = 'counts_by_sample'
), sample_cells AS (
    SELECT DISTINCT c.workbook, c.sheet_row, c.sheet_col, c.header, c.cell
    FROM sheet_cells c WHERE c.workbook IN (SELECT workbook FROM sample_files) AND c.sheet_col >= 3
), sample_labels AS (
    SELECT workbook, sheet_row,
           max(CASE WHEN sheet_col = 1 THEN cell END) AS taxa,
           max(CASE WHEN sheet_col = 2 THEN cell END) AS stage
    FROM sheet_cells
    WHERE workbook IN (SELECT workbook FROM sample_files) AND sheet_col IN (1, 2)
    GROUP BY workbook, sheet_row
), column_ids AS (
    SELECT workbook, sheet_col, header,
           CASE WHEN k > 1 THEN base_id || '_' || CAST(k AS VARCHAR) ELSE base_id END AS sample_id
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY workbook, base_id ORDER BY sheet_col) AS k
        FROM (
            SELECT workbook, sheet_col, header,
                   CASE WHEN header IS NULL THEN 'na' ELSE
                     CASE WHEN c5 = '' THEN 'x' WHEN regexp_matches(c5, '^[0-9]') THEN 'x' || c5 ELSE c5 END
                   END AS base_id
            FROM (
                SELECT DISTINCT workbook, sheet_col, header,
                       lower(regexp_replace(regexp_replace(regexp_replace(
                         regexp_replace(regexp_replace(regexp_replace(strip_accents(header),
                           '["''`‘’“”]', '', 'g'), '%', '_percent_', 'g'), '#', '_number_', 'g'),
                           '([a-z])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9]+', '_', 'g'),
                           '^_+|_+$', '', 'g')) AS c5
                FROM sample_cells
            )
        )
    )
), cell_side AS (
    SELECT c.workbook, c.sheet_row, c.sheet_col, k.sample_id, l.taxa, l.stage,
           CASE WHEN regexp_full_match(c.cell, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN TRY_CAST(c.cell AS DOUBLE) END AS ind_m3
    FROM sample_cells c
    JOIN column_ids k ON c.workbook = k.workbook AND c.sheet_col = k.sheet_col
                     AND c.header IS NOT DISTINCT FROM k.header
    LEFT JOIN sample_labels l ON c.workbook = l.workbook AND c.sheet_row = l.sheet_row
), id_side AS (
    SELECT f.workbook, i.event_id, i.sample_date
    FROM clean_ids i JOIN sample_files f ON i.ids_workbook = f.ids_workbook
), sample_obs AS (
    SELECT coalesce(c.workbook, i.workbook) AS workbook, c.sheet_row, c.sheet_col,
           coalesce(c.sample_id, i.event_id) AS sample_id, i.sample_date AS date,
           c.taxa, c.stage, c.ind_m3
    FROM cell_side c FULL JOIN id_side i ON c.workbook = i.workbook AND c.sample_id = i.event_id
), sample_sums AS (
    SELECT f.station_code, o.date, o.taxa, sum(o.ind_m3) AS ind_m3
    FROM sample_obs o LEFT JOIN (SELECT DISTINCT workbook, station_code FROM sample_files) f USING (workbook)
    WHERE o.ind_m3 IS NOT NULL
    GROUP BY f.station_code, o.date, o.taxa
)
