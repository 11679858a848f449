WITH sales AS (
  SELECT arr, id_mutation,
         arg_min(d, row_seq) FILTER (WHERE u AND d IS NOT NULL) AS date_mutation,
         arg_min(valeur_fonciere, row_seq) FILTER (WHERE u) AS valeur_fonciere,
         sum(surface_reelle_bati) FILTER (WHERE u) AS surface,
         coalesce(sum(nombre_pieces_principales) FILTER (WHERE u), 0)::BIGINT AS pieces,
         arg_min(adresse_nom_voie, row_seq) FILTER (WHERE u AND adresse_nom_voie IS NOT NULL) AS adresse,
         arg_min(adresse_numero, row_seq) FILTER (WHERE u AND adresse_numero IS NOT NULL) AS numero,
         arg_min(code_postal, row_seq) FILTER (WHERE u AND code_postal IS NOT NULL) AS code_postal,
         arg_min(code_commune, row_seq) FILTER (WHERE u AND code_commune IS NOT NULL) AS code_commune,
         count(*) FILTER (WHERE u) AS n_rows,
         bool_or(type_local IS NOT NULL AND type_local <> 'Appartement') AS mixed
  FROM (
    SELECT *, coalesce(type_local = 'Appartement' AND valeur_fonciere > 0 AND surface_reelle_bati > 0, false) AS u,
           CASE WHEN regexp_matches(date_mutation, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN try_strptime(date_mutation, '%Y-%m-%d')::DATE END AS d,
           nullif(regexp_extract(source_file, '(^|[^0-9])([0-9]{5})([^0-9]|$)', 2), '') AS arr
    FROM lots WHERE id_mutation IS NOT NULL AND nature_mutation = 'Vente'
  ) l
  GROUP BY arr, id_mutation
  HAVING NOT bool_or(type_local IS NOT NULL AND type_local <> 'Appartement') AND count(*) FILTER (WHERE u) > 0
     AND sum(surface_reelle_bati) FILTER (WHERE u) > 0
     AND arg_min(valeur_fonciere, row_seq) FILTER (WHERE u) / sum(surface_reelle_bati) FILTER (WHERE u) BETWEEN 5000 AND 30000
),
b AS (SELECT * FROM (VALUES ('<50', 0), ('50-80', 1), ('80-120', 2), ('120-200', 3), ('200+', 4)) t(surface_bucket, bucket_order)),
s AS (SELECT arr, CASE WHEN surface < 50 THEN '<50' WHEN surface < 80 THEN '50-80' WHEN surface < 120 THEN '80-120' WHEN surface < 200 THEN '120-200' ELSE '200+' END AS surface_bucket, valeur_fonciere / surface AS x FROM sales WHERE arr IN (SELECT arr FROM districts)),
m AS (SELECT surface_bucket,
  nullif(count(*) FILTER (WHERE arr = '75101'), 0) AS "75101",
  nullif(count(*) FILTER (WHERE arr = '75102'), 0) AS "75102",
  nullif(count(*) FILTER (WHERE arr = '75103'), 0) AS "75103",
  nullif(count(*) FILTER (WHERE arr = '75104'), 0) AS "75104",
  nullif(count(*) FILTER (WHERE arr = '75105'), 0) AS "75105",
  nullif(count(*) FILTER (WHERE arr = '75106'), 0) AS "75106",
  nullif(count(*) FILTER (WHERE arr = '75107'), 0) AS "75107",
  nullif(count(*) FILTER (WHERE arr = '75108'), 0) AS "75108",
  nullif(count(*) FILTER (WHERE arr = '75109'), 0) AS "75109",
  nullif(count(*) FILTER (WHERE arr = '75110'), 0) AS "75110",
  nullif(count(*) FILTER (WHERE arr = '75111'), 0) AS "75111",
  nullif(count(*) FILTER (WHERE arr = '75112'), 0) AS "75112",
  nullif(count(*) FILTER (WHERE arr = '75113'), 0) AS "75113",
  nullif(count(*) FILTER (WHERE arr = '75114'), 0) AS "75114",
  nullif(count(*) FILTER (WHERE arr = '75115'), 0) AS "75115",
  nullif(count(*) FILTER (WHERE arr = '75116'), 0) AS "75116",
  nullif(count(*) FILTER (WHERE arr = '75117'), 0) AS "75117",
  nullif(count(*) FILTER (WHERE arr = '75118'), 0) AS "75118",
  nullif(count(*) FILTER (WHERE arr = '75119'), 0) AS "75119",
  nullif(count(*) FILTER (WHERE arr = '75120'), 0) AS "75120"
FROM s GROUP BY surface_bucket)
SELECT b.surface_bucket, m."75101", m."75102", m."75103", m."75104", m."75105", m."75106", m."75107", m."75108", m."75109", m."75110", m."75111", m."75112", m."75113", m."75114", m."75115", m."75116", m."75117", m."75118", m."75119", m."75120"
FROM b LEFT JOIN m ON m.surface_bucket = b.surface_bucket ORDER BY b.bucket_order
