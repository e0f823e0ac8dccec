SELECT source_table, id, coalesce(op, 'r') AS op, (CASE WHEN op IS NULL THEN 1 ELSE 2 END)::BIGINT AS lsn,
       name, email, category, price, customer_id, restaurant_id, menu_item_id, quantity, description,
       make_timestamp(epoch_us(created_at) - epoch_us(created_at) % 1000000) AS created_at
FROM (
    SELECT 'orders' AS source_table, o.*, CASE WHEN p.id IS NULL THEN 'c' WHEN o IS DISTINCT FROM p THEN 'u' END AS op
    FROM food_orders o LEFT JOIN food_orders_prior p ON p.id = o.id
    UNION ALL BY NAME SELECT 'customers' AS source_table, * FROM customers
    UNION ALL BY NAME SELECT 'restaurants' AS source_table, * FROM restaurants
    UNION ALL BY NAME SELECT 'menu_items' AS source_table, * FROM menu_items
)
