{{taxa_keys}}, mt_keys AS (
    SELECT DISTINCT match_key FROM taxa_keys WHERE match_key IS NOT NULL
), mt_exact AS (
    SELECT k.match_key, r.taxon_id, r.scientific_name, r.taxonomic_status, 0 AS distance
    FROM mt_keys k JOIN taxon_register r ON lower(r.scientific_name) = lower(k.match_key)
), mt_fuzzy AS (
    SELECT k.match_key, r.taxon_id, r.scientific_name, r.taxonomic_status,
           levenshtein(translate(lower(k.match_key), chr(160) || 'øåíšüéèàçñö', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(11) || chr(12) || chr(14) || chr(15)), translate(lower(r.scientific_name), chr(160) || 'øåíšüéèàçñö', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(11) || chr(12) || chr(14) || chr(15))) AS distance
    -- levenshtein counts bytes here, so non-ASCII letters are first mapped to
    -- single ASCII control characters to count them as one character each.
    FROM mt_keys k JOIN taxon_register r
      ON substr(lower(k.match_key), 1, 2) = substr(lower(r.scientific_name), 1, 2)
    WHERE k.match_key NOT IN (SELECT match_key FROM mt_exact)
      AND levenshtein(translate(lower(k.match_key), chr(160) || 'øåíšüéèàçñö', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(11) || chr(12) || chr(14) || chr(15)), translate(lower(r.scientific_name), chr(160) || 'øåíšüéèàçñö', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(11) || chr(12) || chr(14) || chr(15))) <= 2
), mt_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_key ORDER BY distance, taxon_id) AS candidate_rank
    FROM (SELECT * FROM mt_exact UNION ALL SELECT * FROM mt_fuzzy)
), matches AS (
    SELECT k.match_key, CAST(c.candidate_rank AS INTEGER) AS candidate_rank, c.taxon_id,
           c.scientific_name, c.taxonomic_status, CAST(c.distance AS INTEGER) AS distance
    FROM mt_keys k LEFT JOIN mt_ranked c USING (match_key)
)
