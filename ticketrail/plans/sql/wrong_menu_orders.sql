SELECT o.id AS order_id, o.menu_item_id, o.restaurant_id, r.name AS restaurant, m.restaurant_id AS owner_id, w.name AS owner
FROM food_orders o
JOIN menu_items m ON m.id = o.menu_item_id AND m.restaurant_id <> o.restaurant_id
LEFT JOIN restaurants r ON r.id = o.restaurant_id
LEFT JOIN restaurants w ON w.id = m.restaurant_id
