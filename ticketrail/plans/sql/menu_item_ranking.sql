SELECT m.id AS menu_item_id, m.restaurant_id, m.name AS menu_item, count(o.id) AS total_orders,
       coalesce(sum(o.quantity), 0)::BIGINT AS total_quantity,
       row_number() OVER (PARTITION BY m.restaurant_id ORDER BY count(o.id) DESC, m.id) AS place
FROM menu_items m LEFT JOIN food_orders o ON o.menu_item_id = m.id
GROUP BY m.id, m.restaurant_id, m.name
