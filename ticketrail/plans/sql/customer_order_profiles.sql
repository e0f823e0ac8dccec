-- uses: named_orders
SELECT c.id AS customer_id, c.name AS customer, count(o.order_id) AS total_orders,
       count(DISTINCT o.restaurant_id) AS restaurants, coalesce(sum(o.amount), 0)::DECIMAL(38, 2) AS amount,
       min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at,
       (SELECT f.restaurant_id FROM food_orders f WHERE f.customer_id = c.id AND f.restaurant_id IS NOT NULL
        GROUP BY f.restaurant_id ORDER BY count(*) DESC, f.restaurant_id LIMIT 1) AS favourite_restaurant_id
FROM customers c LEFT JOIN named_orders o ON o.customer_id = c.id
GROUP BY c.id, c.name
