-- The terms that each search looks for in each field, once per repeat.
-- uses: searches
SELECT search_id, unnest(['customer', 'menu_item', 'description']) AS field, term
FROM (SELECT search_id, unnest(regexp_extract_all(lower(q), '[\p{L}\p{N}_]+')) AS term FROM searches)
UNION ALL
SELECT search_id, 'restaurant', q FROM searches
