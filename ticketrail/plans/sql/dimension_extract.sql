SELECT 'customer' AS dimension, id, name, NULL AS category FROM customers
UNION ALL SELECT 'restaurant', id, name, category FROM restaurants
UNION ALL SELECT 'menu_item', id, name, NULL FROM menu_items
