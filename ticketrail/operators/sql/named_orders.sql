-- Every order with the names and the category that its ids point to; null where they point nowhere.
SELECT o.id AS order_id, o.customer_id, c.name AS customer, o.restaurant_id, r.name AS restaurant, r.category,
       o.menu_item_id, m.name AS menu_item, o.quantity, o.description, o.created_at,
       o.quantity * m.price::DECIMAL(38, 2) AS amount
FROM food_orders o
LEFT JOIN customers c ON c.id = o.customer_id
LEFT JOIN restaurants r ON r.id = o.restaurant_id
LEFT JOIN menu_items m ON m.id = o.menu_item_id
