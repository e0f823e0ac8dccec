-- uses: distinct_order_changes
WITH fields AS (
    SELECT order_id, lsn, op, step, committed_at,
           unnest(['customer_id', 'restaurant_id', 'menu_item_id', 'quantity', 'description', 'created_at']) AS field,
           unnest([customer_id::VARCHAR, restaurant_id::VARCHAR, menu_item_id::VARCHAR, quantity::VARCHAR,
                   description, created_us::VARCHAR]) AS value
    FROM distinct_order_changes
)
SELECT order_id, lsn, field, lag(value) OVER steps AS old_value, value AS new_value, committed_at AS changed_at
FROM fields
WINDOW steps AS (PARTITION BY order_id, field ORDER BY step)
QUALIFY op <> 'd' AND lag(op) OVER steps <> 'd' AND old_value IS DISTINCT FROM new_value
