SELECT arr, 'Paris ' || n::VARCHAR || CASE WHEN n % 100 BETWEEN 10 AND 20 THEN 'th' WHEN n % 10 = 1 THEN 'st'
  WHEN n % 10 = 2 THEN 'nd' WHEN n % 10 = 3 THEN 'rd' ELSE 'th' END AS name
FROM (SELECT arr, try_cast(right(arr, 2) AS INTEGER) AS n FROM districts)
