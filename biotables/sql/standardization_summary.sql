WITH {{taxa_keys}}
SELECT (SELECT count(*) FROM (SELECT DISTINCT original_name FROM taxa_std)) AS original_taxa,
       (SELECT count(*) FROM (SELECT DISTINCT genus_species FROM taxa_std)) AS standardized_taxa
