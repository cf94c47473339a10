WITH {{clean_ids}}, landed AS (
    SELECT workbook, any_value(station_code) AS station_code, any_value(ids_workbook) AS ids_workbook,
           min(landed_at) AS first_landed_at, count(*) AS n_landings
    FROM workbooks WHERE content IN ('counts_by_date', 'counts_by_sample') GROUP BY workbook
), last AS (
    SELECT ids_workbook, max(sample_date) AS last_sample_date FROM clean_ids GROUP BY ALL
)
SELECT l.workbook, l.station_code, l.first_landed_at, l.n_landings, s.last_sample_date,
       CAST(CAST(l.first_landed_at AS DATE) - s.last_sample_date AS INTEGER) AS delay_days,
       CAST(l.first_landed_at AS DATE) - s.last_sample_date > 365 AS late
FROM landed l LEFT JOIN last s USING (ids_workbook)
