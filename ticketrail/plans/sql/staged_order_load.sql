-- uses: staged_objects
WITH typed AS (
    SELECT row_id, written, id AS order_id, customer_id, restaurant_id, menu_item_id,
           CASE WHEN json_exists(written, '$.quantity') THEN quantity ELSE 1 END AS quantity,
           written ->> '$.description' AS description,
           CASE WHEN NOT json_exists(written, '$.created_at') THEN staged_at
                WHEN (written ->> '$.created_at') >= '0001' THEN TRY_CAST(regexp_extract(
                    written ->> '$.created_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP)
           END AS created_at
    FROM staged_objects
    WHERE target_table = 'orders'
), checked AS (
    SELECT row_id,
           CASE WHEN written IS NULL THEN 'malformed'
                WHEN order_id IS NULL THEN 'bad_id'
                WHEN customer_id IS NULL AND (written ->> '$.customer_id') IS NOT NULL
                  OR restaurant_id IS NULL AND (written ->> '$.restaurant_id') IS NOT NULL
                  OR menu_item_id IS NULL AND (written ->> '$.menu_item_id') IS NOT NULL THEN 'bad_reference'
                WHEN quantity IS NULL THEN 'bad_quantity'
                WHEN created_at IS NULL AND (written ->> '$.created_at') IS NOT NULL THEN 'bad_created_at'
                ELSE 'ok' END AS status
    FROM typed
)
SELECT c.row_id, c.status, t.* EXCLUDE (row_id, written)
FROM checked c LEFT JOIN typed t ON t.row_id = CASE c.status WHEN 'ok' THEN c.row_id END
