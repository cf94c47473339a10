-- Every key of the flat submissions with its JSON value and type.
flat_records AS (
    SELECT * FROM flat_surveys WHERE json_valid(record) AND json_type(record) = 'OBJECT'
), flat_fields AS (
    SELECT submission_id, asset_id, form_version, submission_time, key,
           json_type(value) AS type,
           -- Numbers as shortest plain decimals: 12.0 is 12.
           CASE WHEN json_type(value) = 'DOUBLE'
                THEN regexp_replace(regexp_replace(CAST(CAST(value AS DECIMAL(38, 12)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '')
                ELSE value ->> '$' END AS text
    FROM (
        SELECT *, json_extract(record, '$."' || key || '"') AS value
        FROM (SELECT *, unnest(json_keys(record)) AS key FROM flat_records)
    )
)
