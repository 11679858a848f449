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
), s AS (SELECT arr, valeur_fonciere / surface AS x FROM sales),
r AS (SELECT quantile_cont(x, 0.02) AS lo, quantile_cont(x, 0.99) AS hi FROM s),
p AS (SELECT lo, hi, CASE WHEN hi > lo THEN 35 ELSE 1 END AS nb, (hi - lo) / 35.0 AS w FROM r),
bins AS (SELECT d.arr, b.bin, p.* FROM (SELECT DISTINCT arr FROM s) d CROSS JOIN p
         CROSS JOIN LATERAL (SELECT unnest(range(1, p.nb + 1)) AS bin) b),
hits AS (SELECT s.arr, CASE WHEN p.nb = 1 THEN 1 ELSE
           (SELECT max(k) FROM (SELECT unnest(range(1, 36)) AS k) kk WHERE s.x >= p.lo + (k - 1) * p.w) END AS bin
         FROM s CROSS JOIN p WHERE s.x >= p.lo AND s.x <= p.hi),
c AS (SELECT arr, bin, count(*) AS n FROM hits GROUP BY ALL)
SELECT bins.arr, bins.bin::INTEGER AS bin,
       CASE WHEN nb = 1 THEN lo ELSE lo + (bins.bin - 1) * w END AS bin_lo,
       CASE WHEN nb = 1 THEN lo ELSE lo + bins.bin * w END AS bin_hi, coalesce(c.n, 0) AS n
FROM bins LEFT JOIN c ON c.arr = bins.arr AND c.bin = bins.bin
