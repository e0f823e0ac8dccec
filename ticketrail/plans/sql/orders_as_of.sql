-- uses: order_changes
SELECT as_of, order_id, lsn, customer_id, restaurant_id, menu_item_id, quantity, description, created_at
FROM (SELECT unnest(['2025-02-03', '2025-02-17', '2025-03-10'])::TIMESTAMP AS as_of)
JOIN order_changes ON committed_at < as_of
QUALIFY step = max(step) OVER (PARTITION BY as_of, order_id) AND op <> 'd'
