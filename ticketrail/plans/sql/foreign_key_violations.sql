SELECT 'food_orders' AS child_table, o.id AS child_id, 'customer_id' AS fk_column, customer_id AS missing_id
FROM food_orders o ANTI JOIN customers p ON p.id = o.customer_id WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'food_orders', o.id, 'restaurant_id', restaurant_id
FROM food_orders o ANTI JOIN restaurants p ON p.id = o.restaurant_id WHERE restaurant_id IS NOT NULL
UNION ALL
SELECT 'food_orders', o.id, 'menu_item_id', menu_item_id
FROM food_orders o ANTI JOIN menu_items p ON p.id = o.menu_item_id WHERE menu_item_id IS NOT NULL
UNION ALL
SELECT 'menu_items', m.id, 'restaurant_id', restaurant_id
FROM menu_items m ANTI JOIN restaurants p ON p.id = m.restaurant_id WHERE restaurant_id IS NOT NULL
