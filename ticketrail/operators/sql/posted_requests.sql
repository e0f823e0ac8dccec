-- Each request once, with its body as JSON if that is an object, and its fields where they fit their type.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
                   THEN body::JSON END AS written
    FROM (SELECT DISTINCT * FROM order_requests)
)
SELECT *,
       list_transform(json_extract(written, ['$.customer_id', '$.restaurant_id', '$.menu_item_id', '$.quantity']),
                      lambda v: TRY_CAST(regexp_extract(v::VARCHAR, '^"?(-?\d+)"?$', 1) AS BIGINT)) AS numbers,
       numbers[1] AS customer_id,
       numbers[2] AS restaurant_id,
       numbers[3] AS menu_item_id,
       TRY_CAST(numbers[4] AS INTEGER) AS quantity,
       CASE WHEN json_type(written, '$.description') = 'VARCHAR' THEN written ->> '$.description' END AS description
FROM objects
