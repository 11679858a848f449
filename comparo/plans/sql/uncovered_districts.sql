WITH need AS (SELECT unnest(['id_mutation','date_mutation','nature_mutation','valeur_fonciere','type_local','surface_reelle_bati',
  'nombre_pieces_principales','adresse_nom_voie','adresse_numero','code_postal','code_commune']) AS c),
ok AS (SELECT arr FROM registry_files f WHERE year = 2024 AND size_bytes > 200
       AND (SELECT count(*) FROM need WHERE NOT list_contains(string_split(f.first_line, ','), need.c)) = 0)
SELECT DISTINCT arr FROM listing_store WHERE arr NOT IN (SELECT arr FROM ok)
