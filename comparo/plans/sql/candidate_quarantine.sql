WITH f AS (SELECT DISTINCT ON (file_name) file_name, batch_id, body FROM candidate_files ORDER BY file_name)
SELECT file_name, batch_id,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'not_array' END AS reason
FROM f
WHERE NOT json_valid(body) OR json_type(body::JSON) <> 'ARRAY'
