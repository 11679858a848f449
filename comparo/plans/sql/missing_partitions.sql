WITH need AS (SELECT unnest(['id_mutation','date_mutation','nature_mutation','valeur_fonciere','type_local','surface_reelle_bati',
  'nombre_pieces_principales','adresse_nom_voie','adresse_numero','code_postal','code_commune']) AS c),
st AS (SELECT d.arr, y.year, f.file_name, f.size_bytes,
  CASE WHEN f.file_name IS NULL THEN 'absent' WHEN f.size_bytes <= 200 THEN 'too_small'
       WHEN (SELECT count(*) FROM need WHERE NOT list_contains(string_split(f.first_line, ','), need.c)) > 0 THEN 'bad_header'
       ELSE 'usable' END AS status
  FROM districts d CROSS JOIN (SELECT unnest(range(2019, 2027))::INTEGER AS year) y
  LEFT JOIN registry_files f ON f.arr = d.arr AND f.year = y.year)
SELECT arr, year, status AS reason FROM st WHERE status <> 'usable'
