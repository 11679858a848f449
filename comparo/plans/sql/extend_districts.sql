WITH c AS (SELECT arr, true AS c FROM districts UNION ALL SELECT arr, false FROM listing_store),
u AS (SELECT arr, bool_or(c) AS in_config FROM c WHERE regexp_full_match(arr, '751[0-9]{2}') GROUP BY arr)
SELECT arr, row_number() OVER (ORDER BY arr)::INTEGER AS position, in_config FROM u
