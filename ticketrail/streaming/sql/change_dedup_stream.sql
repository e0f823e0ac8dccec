-- uses: distinct_order_changes
SELECT order_id, lsn, op, committed_at, customer_id, restaurant_id, menu_item_id, quantity, description
FROM distinct_order_changes
