taxa_texts AS (
    SELECT DISTINCT cell AS original_name FROM sheet_cells WHERE header = 'TAXA'
), taxa_std AS (
    SELECT original_name,
      CASE
        WHEN original_name IS NULL THEN NULL
        WHEN contains(original_name, '+') THEN
          (CASE WHEN regexp_matches(original_name, '^[A-Z][a-z]+')
                THEN regexp_extract(original_name, '^[A-Z][a-z]+') ELSE 'NA' END) || ' spp'
        WHEN regexp_matches(original_name, '[A-Z][a-z]*idae[\s\p{Z}]+n\.i\.') THEN
          regexp_replace(regexp_extract(original_name, '[A-Z][a-z]*idae'), 'idae$', 'genus') || ' sp'
        WHEN regexp_matches(original_name, '^[A-Z][a-z]+[\s\p{Z}]*-') THEN
          regexp_extract(original_name, '^[A-Z][a-z]+') || ' indet'
        WHEN regexp_matches(original_name, '^[A-Z][a-z]+[\s\p{Z}]+(?:\([A-Z][a-z]+\)[\s\p{Z}]+)?[a-z]+') THEN
          regexp_extract(original_name, '^([A-Z][a-z]+)(?:[\s\p{Z}]+\([A-Z][a-z]+\))?([\s\p{Z}]+[a-z]+)', 1)
          || regexp_extract(original_name, '^([A-Z][a-z]+)(?:[\s\p{Z}]+\([A-Z][a-z]+\))?([\s\p{Z}]+[a-z]+)', 2)
        ELSE original_name
      END AS genus_species
    FROM taxa_texts
), taxa_keys AS (
    SELECT original_name, genus_species, genus, species,
           coalesce(genus || ' ' || species, genus, original_name) AS match_key
    FROM (
        SELECT *, string_split(genus_species, ' ')[1] AS genus, string_split(genus_species, ' ')[2] AS species
        FROM taxa_std
    )
)
