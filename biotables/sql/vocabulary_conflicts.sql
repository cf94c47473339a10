SELECT term_kind, local_term, count(*) AS n_mappings, min(preferred_term) AS first_term,
       max(preferred_term) AS last_term
FROM (SELECT DISTINCT term_kind, local_term, preferred_term, term_uri FROM term_vocabulary)
GROUP BY ALL HAVING count(*) >= 2
