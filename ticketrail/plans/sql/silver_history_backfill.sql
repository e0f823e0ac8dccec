-- uses: batch_upserts
SELECT batch_start, order_id, customer_id, c.name AS customer, o.restaurant_id, r.name AS restaurant, r.category,
       menu_item_id, m.name AS menu_item, quantity, description, event_ts_ms, created_at
FROM batch_upserts o
LEFT JOIN customers c ON c.id = o.customer_id
LEFT JOIN restaurants r ON r.id = o.restaurant_id
LEFT JOIN menu_items m ON m.id = o.menu_item_id
