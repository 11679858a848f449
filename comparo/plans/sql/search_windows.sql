SELECT batch_id, pos,
  CASE WHEN ok THEN trunc(price_eur * 0.98)::BIGINT END AS price_min,
  CASE WHEN ok THEN trunc(price_eur * 1.02)::BIGINT END AS price_max,
  CASE WHEN ok THEN greatest(1, trunc(surface_m2 * 0.95)::BIGINT) END AS surface_min,
  CASE WHEN ok THEN trunc(surface_m2 * 1.05)::BIGINT END AS surface_max,
  CASE WHEN regexp_matches(right(arr, 2), '^[0-9]{2}$') THEN right(arr, 2)::INTEGER END AS arr_number,
  CASE WHEN regexp_matches(right(arr, 2), '^[0-9]{2}$') THEN '750' || right(arr, 2) END AS postcode
FROM (SELECT *, coalesce(price_eur <> 0 AND surface_m2 <> 0, false) AS ok FROM listing_store)
