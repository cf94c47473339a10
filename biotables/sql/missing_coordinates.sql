WITH {{occurrences}}
SELECT e.workbook, e.eventID, e.eventDate, f.station_code, e.decimalLatitude, e.decimalLongitude
FROM events e JOIN (SELECT DISTINCT workbook, station_code FROM files) f USING (workbook)
WHERE e.decimalLatitude IS NULL OR e.decimalLongitude IS NULL
