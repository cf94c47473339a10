WITH {{clean_ids}}, {{sample_obs}}
SELECT workbook, sheet_row, sheet_col, sample_id, date, taxa, stage, ind_m3 FROM sample_obs
