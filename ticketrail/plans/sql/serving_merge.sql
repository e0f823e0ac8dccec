-- uses: order_changes
WITH newer AS (
    SELECT * FROM order_changes WHERE committed_at >= '2025-03-03' QUALIFY step = max(step) OVER (PARTITION BY order_id)
)
SELECT order_id, customer_id, restaurant_id, menu_item_id, quantity, description, created_at,
       CASE WHEN order_id IN (SELECT id FROM food_orders_prior) THEN 'replaced' ELSE 'inserted' END AS action
FROM newer
WHERE op <> 'd'
UNION ALL
SELECT id, customer_id, restaurant_id, menu_item_id, quantity, description,
       make_timestamp(epoch_us(created_at) - epoch_us(created_at) % 1000000), 'kept'
FROM food_orders_prior
WHERE id NOT IN (SELECT order_id FROM newer)
