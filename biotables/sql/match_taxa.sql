WITH {{match_taxa}}
SELECT * FROM matches
