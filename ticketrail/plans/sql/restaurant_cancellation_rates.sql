-- uses: order_changes, current_orders
WITH orders AS (
    SELECT restaurant_id,
           order_id IN (SELECT order_id FROM order_changes WHERE op = 'u') AS edited,
           order_id NOT IN (SELECT order_id FROM current_orders) AS cancelled
    FROM order_changes
    WHERE op <> 'd'
    QUALIFY step = max(step) OVER (PARTITION BY order_id)
)
SELECT restaurant_id, r.name AS restaurant, count(*) AS total_orders, count(*) FILTER (edited) AS edited_orders,
       count(*) FILTER (cancelled) AS cancelled_orders, cancelled_orders / total_orders AS cancel_rate
FROM orders LEFT JOIN restaurants r ON r.id = restaurant_id
GROUP BY restaurant_id, r.name
