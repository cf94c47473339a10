clean_ids AS (
    SELECT ids_workbook, id_row, sample_date, base_id, date_cell,
           CASE WHEN k > 1 THEN base_id || '_' || CAST(k AS VARCHAR) ELSE base_id END AS event_id,
           net, fixative
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ids_workbook, base_id ORDER BY id_row) AS k
        FROM (
            SELECT ids_workbook, id_row, net, fixative, date_cell,
                   CASE
                     WHEN regexp_full_match(date_cell, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                       THEN DATE '1899-12-30' + TRY_CAST(trunc(TRY_CAST(date_cell AS DOUBLE)) AS INTEGER)
                     WHEN regexp_matches(date_cell, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(substr(date_cell, 1, 10) AS DATE)
                   END AS sample_date,
                   CASE WHEN sample_id IS NULL THEN 'na' ELSE
                     CASE WHEN c5 = '' THEN 'x' WHEN regexp_matches(c5, '^[0-9]') THEN 'x' || c5 ELSE c5 END
                   END AS base_id
            FROM (
                SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(
                         regexp_replace(regexp_replace(regexp_replace(strip_accents(sample_id),
                           '["''`‘’“”]', '', 'g'), '%', '_percent_', 'g'), '#', '_number_', 'g'),
                           '([a-z])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9]+', '_', 'g'),
                           '^_+|_+$', '', 'g')) AS c5
                FROM sample_ids
            )
        )
    )
)
