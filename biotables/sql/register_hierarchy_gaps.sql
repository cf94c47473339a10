SELECT * FROM (
    SELECT r.taxon_id, r.scientific_name, r.accepted_taxon_id, a.taxonomic_status AS accepted_status,
           list_filter([CASE WHEN a.phylum IS NULL THEN 'phylum' END, CASE WHEN a.class_name IS NULL THEN 'class_name' END,
                        CASE WHEN a.order_name IS NULL THEN 'order_name' END, CASE WHEN a.family IS NULL THEN 'family' END],
                       lambda rank: rank IS NOT NULL) AS missing_ranks,
           a.family IS NULL AS family_missing
    FROM taxon_register r LEFT JOIN taxon_register a ON a.taxon_id = r.accepted_taxon_id
) WHERE len(missing_ranks) > 0
