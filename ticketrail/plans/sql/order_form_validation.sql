-- uses: posted_requests
WITH fields AS (
    SELECT request_id, written, description,
           unnest(['customer_id', 'restaurant_id', 'menu_item_id', 'quantity', 'description']) AS field,
           unnest([customer_id, restaurant_id, menu_item_id, quantity]) AS number
    FROM posted_requests
    WHERE written IS NOT NULL
)
SELECT request_id, field,
       CASE WHEN (written ->> field) IS NULL THEN 'missing'
            WHEN field <> 'description' THEN CASE WHEN number IS NULL THEN 'not_integer' WHEN number = 0 THEN 'zero' END
            WHEN description IS NULL THEN 'not_text'
            WHEN regexp_full_match(description, '[\pZ\x09-\x0D\x85]*') THEN 'blank' END AS problem
FROM fields
WHERE problem IS NOT NULL
UNION ALL
SELECT request_id, 'body', 'malformed' FROM posted_requests WHERE written IS NULL
