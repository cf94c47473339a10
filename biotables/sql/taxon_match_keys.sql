WITH {{taxa_keys}}
SELECT * FROM taxa_keys
