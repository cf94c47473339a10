SELECT scientific_name, count(*) AS n_ids, list_sort(list(taxon_id)) AS taxon_ids,
       count(*) FILTER (WHERE taxonomic_status = 'accepted') AS n_accepted,
       list_sort(list(DISTINCT taxonomic_status)) AS statuses
FROM taxon_register GROUP BY scientific_name HAVING count(*) >= 2
