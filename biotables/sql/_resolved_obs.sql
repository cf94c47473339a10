{{observations}}, {{resolved}}, robs AS (
    SELECT o.*, f.station_code, r.acceptedNameUsage AS accepted, r.family, year(o.eventDate) AS year
    FROM obs o
    LEFT JOIN (SELECT DISTINCT workbook, station_code FROM files) f USING (workbook)
    LEFT JOIN taxa_keys k ON k.original_name = o.scientificName
    LEFT JOIN resolved r ON r.match_key = k.match_key
    WHERE o.individualCount IS NOT NULL AND o.eventDate IS NOT NULL
), robs_events AS (
    SELECT DISTINCT station_code, workbook, eventID, eventDate FROM robs
), robs_density AS (
    SELECT station_code, workbook, eventID, eventDate, accepted, sum(individualCount) AS density
    FROM robs WHERE accepted IS NOT NULL GROUP BY ALL
)
