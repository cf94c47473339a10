{{match_taxa}}, resolved AS (
    SELECT b.match_key, b.taxon_id, b.scientific_name AS scientificName,
           b.taxonomic_status AS taxonomicStatus, a.taxon_id AS acceptedTaxonID,
           a.scientific_name AS acceptedNameUsage, a.scientific_name_id AS scientificNameID,
           a.kingdom, a.phylum, a.class_name AS "class", a.order_name AS "order", a.family,
           a.genus, a.specific_epithet AS specificEpithet
    FROM (SELECT * FROM matches WHERE candidate_rank = 1 OR candidate_rank IS NULL) b
    LEFT JOIN taxon_register l ON l.taxon_id = b.taxon_id
    LEFT JOIN taxon_register a ON a.taxon_id = l.accepted_taxon_id
)
