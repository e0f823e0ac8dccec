-- uses: staged_objects
WITH checked AS (
    SELECT row_id, target_table, id,
           written ->> '$.name' AS name,
           TRY_CAST(regexp_extract(written ->> '$.price', '^-?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS price,
           CASE WHEN written IS NULL THEN 'malformed'
                WHEN id IS NULL THEN 'bad_id'
                WHEN name IS NULL OR length(name) > CASE target_table WHEN 'customers' THEN 100 ELSE 150 END THEN 'bad_name'
                WHEN target_table = 'customers' AND length(written ->> '$.email') > 150 THEN 'bad_email'
                WHEN target_table = 'restaurants' AND length(written ->> '$.category') > 100 THEN 'bad_category'
                WHEN target_table <> 'menu_items' THEN 'ok'
                WHEN restaurant_id IS NULL AND (written ->> '$.restaurant_id') IS NOT NULL THEN 'bad_restaurant_id'
                WHEN price IS NULL OR abs(price) >= 100000000 THEN 'bad_price'
                ELSE 'ok' END AS status
    FROM staged_objects
    WHERE target_table IN ('customers', 'restaurants', 'menu_items')
)
SELECT row_id, target_table, status, CASE status WHEN 'ok' THEN id END AS id, CASE status WHEN 'ok' THEN name END AS name,
       CASE WHEN status = 'ok' AND target_table = 'menu_items' THEN price END AS price
FROM checked
