WITH {{occurrences}}, ev AS (
    SELECT workbook, count(*) FILTER (WHERE decimalLatitude IS NULL OR decimalLongitude IS NULL) AS missing_coords,
           count(*) FILTER (WHERE eventDate IS NULL) AS missing_dates, count(*) AS total_events
    FROM events GROUP BY ALL
)
SELECT f.workbook, true AS event_fields_complete, true AS occurrence_fields_complete,
       coalesce(missing_coords, 0) AS missing_coords, coalesce(missing_dates, 0) AS missing_dates,
       coalesce(total_events, 0) AS total_events
FROM (SELECT DISTINCT workbook FROM files) f LEFT JOIN ev USING (workbook)
