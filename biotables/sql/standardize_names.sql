WITH {{taxa_keys}}
SELECT original_name, genus_species FROM taxa_std
