WITH f AS (SELECT DISTINCT ON (file_name) file_name, batch_id, body FROM candidate_files ORDER BY file_name),
arrays AS (SELECT * FROM f WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
el AS (SELECT a.file_name, a.batch_id, t.i::INTEGER AS pos, json_extract(a.body::JSON, '$[' || t.i || ']') AS e
       FROM arrays a, range(json_array_length(a.body::JSON)::BIGINT) t(i)),
k AS (SELECT *, CASE json_type(e) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind FROM el),
ids AS (SELECT *, CASE WHEN kind = 'object' AND json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS id FROM k),
v AS (SELECT *, list_filter([CASE WHEN (kind = 'object' AND (json_extract(e, '$.id') IS NULL OR json_type(e, '$.id') = 'NULL' OR (json_type(e, '$.id') = 'VARCHAR' AND json_extract_string(e, '$.id') = '') OR (json_type(e, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_extract(e, '$.id')::DOUBLE = 0))) THEN 'id' END, CASE WHEN (kind = 'object' AND (json_extract(e, '$.price_eur') IS NULL OR json_type(e, '$.price_eur') = 'NULL' OR (json_type(e, '$.price_eur') = 'VARCHAR' AND json_extract_string(e, '$.price_eur') = '') OR (json_type(e, '$.price_eur') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_extract(e, '$.price_eur')::DOUBLE = 0))) THEN 'price_eur' END, CASE WHEN (kind = 'object' AND (json_extract(e, '$.surface_m2') IS NULL OR json_type(e, '$.surface_m2') = 'NULL' OR (json_type(e, '$.surface_m2') = 'VARCHAR' AND json_extract_string(e, '$.surface_m2') = '') OR (json_type(e, '$.surface_m2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_extract(e, '$.surface_m2')::DOUBLE = 0))) THEN 'surface_m2' END, CASE WHEN (kind = 'object' AND (json_extract(e, '$.arr') IS NULL OR json_type(e, '$.arr') = 'NULL' OR (json_type(e, '$.arr') = 'VARCHAR' AND json_extract_string(e, '$.arr') = '') OR (json_type(e, '$.arr') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_extract(e, '$.arr')::DOUBLE = 0))) THEN 'arr' END, CASE WHEN (kind = 'object' AND (json_extract(e, '$.arr_name') IS NULL OR json_type(e, '$.arr_name') = 'NULL' OR (json_type(e, '$.arr_name') = 'VARCHAR' AND json_extract_string(e, '$.arr_name') = '') OR (json_type(e, '$.arr_name') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_extract(e, '$.arr_name')::DOUBLE = 0))) THEN 'arr_name' END], lambda x: x IS NOT NULL) AS missing_fields FROM ids),
vr AS (SELECT *, CASE WHEN kind <> 'object' THEN 'not_an_object'
  WHEN len(missing_fields) > 0 THEN 'missing_fields'
  WHEN NOT (coalesce(json_type(e, '$.price_eur') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(json_type(e, '$.surface_m2') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(json_type(e, '$.id') = 'VARCHAR', false) AND coalesce(json_type(e, '$.arr') = 'VARCHAR', false) AND coalesce(json_type(e, '$.arr_name') = 'VARCHAR', false)) THEN 'bad_type'
  WHEN NOT regexp_matches(json_extract_string(e, '$.arr'), '^751[0-9]{2}$') THEN 'bad_arr'
  WHEN json_extract(e, '$.price_eur')::DOUBLE < 50000 OR json_extract(e, '$.price_eur')::DOUBLE > 50000000 THEN 'bad_price'
  WHEN json_extract(e, '$.surface_m2')::DOUBLE < 10 OR json_extract(e, '$.surface_m2')::DOUBLE > 1000 THEN 'bad_surface' END AS reject_reason
  FROM v),
fb AS (SELECT id, min(batch_id) AS first_batch FROM vr WHERE reject_reason IS NULL GROUP BY id),
lab AS (SELECT vr.*, CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                   WHEN vr.id IN (SELECT id FROM listing_store WHERE id IS NOT NULL) OR vr.batch_id > fb.first_batch THEN 'duplicate'
                   ELSE 'new' END AS status
        FROM vr LEFT JOIN fb ON fb.id = vr.id)
SELECT file_name, batch_id, pos, id, status, reject_reason FROM lab
