-- Each staged row once, with its text as JSON if that is an object, and its integers where they fit.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(row_json) AND regexp_matches(row_json, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(row_json, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
                   THEN row_json::JSON END AS written
    FROM (SELECT DISTINCT * FROM staged_rows)
)
SELECT *,
       list_transform(json_extract(written, ['$.id', '$.customer_id', '$.restaurant_id', '$.menu_item_id', '$.quantity']),
                      lambda v: TRY_CAST(regexp_extract(v::VARCHAR, '^"?(-?\d+)"?$', 1) AS BIGINT)) AS numbers,
       numbers[1] AS id,
       numbers[2] AS customer_id,
       numbers[3] AS restaurant_id,
       numbers[4] AS menu_item_id,
       TRY_CAST(numbers[5] AS INTEGER) AS quantity
FROM objects
