{{observations}}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY eventID ASC NULLS LAST, first_pos) AS n
    FROM obs_pos
), occ AS (
    SELECT workbook, eventID, eventDate, coalesce(eventID, 'NA') || '-occ' || CAST(n AS VARCHAR) AS occurrenceID,
           scientificName, individualCount, lifeStage, net, fixative,
           CASE WHEN individualCount > 0 THEN 'present' WHEN individualCount <= 0 THEN 'absent' END AS occurrenceStatus
    FROM numbered
), emof AS (
    SELECT * FROM (
        SELECT workbook, eventID, strftime(eventDate, '%Y-%m-%d') AS eventDate, occurrenceID,
               'individualCount' AS measurementType,
               CASE WHEN individualCount = 0 THEN '0' ELSE printf('%.15g', individualCount) END AS measurementValue,
               'individuals per cubic meter' AS measurementUnit,
               'Abundance count from microscopic analysis' AS measurementRemarks
        FROM occ
        UNION ALL
        SELECT workbook, eventID, strftime(eventDate, '%Y-%m-%d'), occurrenceID, 'lifeStage', lifeStage,
               'categorical', 'Development stage classification' FROM occ
        UNION ALL
        SELECT workbook, eventID, strftime(eventDate, '%Y-%m-%d'), occurrenceID, 'net', net, 'text', NULL FROM occ
        UNION ALL
        SELECT workbook, eventID, strftime(eventDate, '%Y-%m-%d'), occurrenceID, 'fixative', fixative, 'text', NULL FROM occ
    ) WHERE measurementValue IS NOT NULL AND measurementValue <> ''
), events AS (
    SELECT e.workbook, e.eventID, e.eventDate,
           s.decimal_latitude AS decimalLatitude, s.decimal_longitude AS decimalLongitude
    FROM (SELECT DISTINCT workbook, eventID, eventDate FROM obs) e
    JOIN (SELECT DISTINCT workbook, station_code FROM files) f USING (workbook)
    LEFT JOIN stations s ON s.station_code = f.station_code
)
