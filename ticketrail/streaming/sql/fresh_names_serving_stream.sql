-- uses: current_orders, dimension_tables_stream
SELECT order_id, customer_id, c.name AS customer, o.restaurant_id, r.name AS restaurant, r.category,
       menu_item_id, m.name AS menu_item, quantity
FROM current_orders o
LEFT JOIN dimension_tables_stream c ON c.source_table = 'customers' AND c.id = o.customer_id
LEFT JOIN dimension_tables_stream r ON r.source_table = 'restaurants' AND r.id = o.restaurant_id
LEFT JOIN dimension_tables_stream m ON m.source_table = 'menu_items' AND m.id = o.menu_item_id
