-- uses: current_orders
SELECT order_id, lsn, field, shown_value
FROM (
    SELECT order_id, lsn,
           unnest(['customer_id', 'restaurant_id', 'menu_item_id', 'quantity', 'description', 'created_at']) AS field,
           unnest([customer_id::VARCHAR, restaurant_id::VARCHAR, menu_item_id::VARCHAR, quantity::VARCHAR,
                   description, created_us::VARCHAR]) AS shown_value,
           unnest([images[1] IS NULL, images[3] IS NULL, images[5] IS NULL, TRY_CAST(images[7] AS INTEGER) IS NULL,
                   (event ->> '$.after.description') IS NULL, images[9] IS NULL]) AS cleared
    FROM current_orders
    WHERE json_type(event, '$.after') = 'OBJECT'
)
WHERE cleared AND shown_value IS NOT NULL
