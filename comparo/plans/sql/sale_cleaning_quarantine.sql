WITH l AS (
  SELECT *, nullif(regexp_extract(source_file, '(^|[^0-9])([0-9]{5})([^0-9]|$)', 2), '') AS arr,
         coalesce(nature_mutation = 'Vente', false) AS v,
         coalesce(nature_mutation = 'Vente' AND type_local = 'Appartement' AND valeur_fonciere > 0 AND surface_reelle_bati > 0, false) AS u
  FROM lots WHERE id_mutation IS NOT NULL),
s AS (SELECT arr, id_mutation, bool_or(v) AS has_resale,
             bool_or(v AND type_local IS NOT NULL AND type_local <> 'Appartement') AS mixed,
             count(*) FILTER (WHERE u) AS n_rows,
             arg_min(valeur_fonciere, row_seq) FILTER (WHERE u) / sum(surface_reelle_bati) FILTER (WHERE u) AS x
      FROM l GROUP BY arr, id_mutation),
r AS (SELECT arr, id_mutation,
        CASE WHEN NOT has_resale THEN 'not_resale' WHEN mixed THEN 'mixed' WHEN n_rows = 0 THEN 'unmeasured'
             WHEN x < 5000 THEN 'too_cheap' WHEN x > 30000 THEN 'too_dear' END AS reason,
        CASE WHEN has_resale AND NOT mixed AND n_rows > 0 THEN x END AS eur_per_m2 FROM s)
SELECT * FROM r WHERE reason IS NOT NULL
