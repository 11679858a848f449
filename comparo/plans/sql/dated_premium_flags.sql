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
     AND arg_min(valeur_fonciere, row_seq) FILTER (WHERE u) / sum(surface_reelle_bati) FILTER (WHERE u) BETWEEN 5000 AND 40000
),
bs AS (SELECT arr, valeur_fonciere / surface AS x,
              CASE WHEN surface < 80 THEN '<80 m²' WHEN surface <= 250 THEN '80-250 m²' END AS band FROM sales),
ast AS (SELECT arr, count(*) AS n, quantile_cont(x, 0.5) AS median FROM bs GROUP BY arr),
bst AS (SELECT arr, band, count(*) AS n, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.25) AS p25,
               quantile_cont(x, 0.75) AS p75 FROM bs WHERE band IS NOT NULL GROUP BY arr, band),
l AS (SELECT *, CASE WHEN price_eur <> 0 AND surface_m2 <> 0 THEN price_eur / surface_m2 END AS ask,
             CASE WHEN surface_m2 < 80 THEN '<80 m²' WHEN surface_m2 >= 80 THEN '80-250 m²' END AS lband
      FROM listing_store),
j AS (SELECT l.*, ast.n AS arr_n, ast.median AS arr_median, bst.n AS band_n, bst.median AS band_median,
             bst.p25 AS band_p25, bst.p75 AS band_p75, bst.band AS band_label,
             CASE WHEN l.ask IS NULL OR bst.p25 IS NULL THEN NULL
                  WHEN l.ask < bst.p25 * 0.92::DOUBLE THEN 'underpriced'
                  WHEN l.ask < bst.p25 THEN 'below-band'
                  WHEN l.ask <= bst.p75 THEN 'in-band'
                  WHEN l.ask <= bst.p75 * 1.08::DOUBLE THEN 'above-band'
                  ELSE 'overpriced' END AS raw_verdict
      FROM l LEFT JOIN ast ON ast.arr = l.arr LEFT JOIN bst ON bst.arr = l.arr AND bst.band = l.lband),
scored AS (SELECT *, coalesce(raw_verdict, CASE WHEN needs_data THEN 'needs-data' END) AS verdict FROM j)
SELECT batch_id, pos,
       coalesce(contains(lower(condition), 'dated') OR contains(lower(condition), 'needs work') OR contains(lower(condition), 'average'), false) AS dated,
       coalesce((contains(lower(condition), 'dated') OR contains(lower(condition), 'needs work') OR contains(lower(condition), 'average')) AND ask > band_p75, false) AS dated_premium
FROM scored
