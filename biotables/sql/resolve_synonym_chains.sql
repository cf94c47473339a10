WITH RECURSIVE walk(taxon_id, cur, seen, hops, state) AS (
    SELECT taxon_id, taxon_id, [taxon_id], 0, CAST(NULL AS VARCHAR) FROM taxon_register
    UNION ALL
    SELECT w.taxon_id, r.accepted_taxon_id, list_append(w.seen, r.accepted_taxon_id), w.hops + 1,
           NULL
    FROM walk w JOIN taxon_register r ON r.taxon_id = w.cur
    WHERE r.accepted_taxon_id IS NOT NULL AND r.accepted_taxon_id <> w.cur
      AND r.accepted_taxon_id IN (SELECT taxon_id FROM taxon_register)
      AND NOT list_contains(w.seen, r.accepted_taxon_id)
), last_step AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY taxon_id ORDER BY hops DESC) = 1
)
SELECT l.taxon_id,
       CASE WHEN r.accepted_taxon_id = l.cur THEN l.cur END AS final_taxon_id,
       CAST(CASE WHEN r.accepted_taxon_id <> l.cur AND list_contains(l.seen, r.accepted_taxon_id)
                 THEN l.hops + 1 ELSE l.hops END AS INTEGER) AS hops,
       CASE WHEN r.accepted_taxon_id = l.cur THEN CASE WHEN l.hops = 0 THEN 'accepted' ELSE 'resolved' END
            WHEN r.accepted_taxon_id IS NULL OR r.accepted_taxon_id NOT IN (SELECT taxon_id FROM taxon_register) THEN 'unresolved'
            ELSE 'cycle' END AS outcome
FROM last_step l JOIN taxon_register r ON r.taxon_id = l.cur
