WITH {{flat_fields}}, named AS (
    SELECT *, array_to_string(list_transform(string_split(key, '.'), lambda piece: CASE WHEN regexp_full_match(piece, '[0-9]+') THEN '*' ELSE piece END), '.') AS field,
           CASE type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json
    FROM flat_fields
)
SELECT asset_id, form_version, field,
       coalesce(list_sort(list(DISTINCT json) FILTER (json IS NOT NULL)), []) AS types,
       count(DISTINCT submission_id) AS n_submissions,
       min(submission_time) AS first_submission, max(submission_time) AS last_submission
FROM named GROUP BY asset_id, form_version, field
