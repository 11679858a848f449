SELECT batch_id, pos, id, t AS url_trimmed,
       CASE WHEN contains(t, '/annonce-') OR regexp_full_match(t, 'https://properties\.lefigaro\.com/announces/[^/]+/\d+/?') THEN 'specific' ELSE 'search' END AS url_kind
FROM (SELECT *, regexp_replace(coalesce(url, ''), '^\s+|\s+$', '', 'g') AS t FROM listing_store)
