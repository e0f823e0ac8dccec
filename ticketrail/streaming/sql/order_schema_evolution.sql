-- uses: current_orders
SELECT order_id, lsn, customer_id, restaurant_id, menu_item_id, quantity, description, created_at,
       coalesce(event ->> '$.after.channel', event ->> '$.before.channel') AS channel,
       coalesce(TRY_CAST(regexp_extract((event -> '$.after.pickup.counter')::VARCHAR, '^-?\d+$') AS BIGINT),
                TRY_CAST(regexp_extract((event -> '$.before.pickup.counter')::VARCHAR, '^-?\d+$') AS BIGINT)) AS pickup_counter,
       received_at < '2025-03-29' AS backfilled
FROM current_orders
