-- uses: order_intake
WITH orders AS (
    SELECT restaurant_id, false AS is_new FROM food_orders
    UNION ALL
    SELECT restaurant_id, true FROM order_intake WHERE status = 'accepted'
)
SELECT dimension, name, count(*) FILTER (NOT is_new) AS orders_before, count(*) FILTER (is_new) AS new_orders,
       count(*) AS total_orders
FROM (
    SELECT unnest(['restaurant', 'category']) AS dimension, unnest([r.name, r.category]) AS name, is_new
    FROM orders LEFT JOIN restaurants r ON r.id = restaurant_id
)
GROUP BY ALL
