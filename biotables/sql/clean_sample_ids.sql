WITH {{clean_ids}}
SELECT ids_workbook, id_row, sample_date, event_id, net, fixative FROM clean_ids
