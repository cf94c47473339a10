WITH taxa_texts AS (
    SELECT DISTINCT cell AS original_name FROM sheet_cells WHERE header = 'TAXA'
)
SELECT original_name,
  CASE
    WHEN original_name IS NULL THEN NULL
    WHEN contains(original_name, '+') THEN 'species complex'
    WHEN regexp_matches(original_name, '[A-Z][a-z]*idae[\s\p{Z}]+n\.i\.') THEN 'family level identification'
    WHEN regexp_matches(original_name, '^[A-Z][a-z]+[\s\p{Z}]*-') THEN 'genus level identification'
    WHEN regexp_matches(original_name, '^[A-Z][a-z]+[\s\p{Z}]+(?:\([A-Z][a-z]+\)[\s\p{Z}]+)?[a-z]+') THEN 'accepted'
  END AS level
FROM taxa_texts
