-- uses: last_order_changes, current_orders
SELECT order_id, l.lsn, l.event_ts_ms, l.op = 'd' AS is_deleted,
       c.customer_id, c.restaurant_id, c.menu_item_id, c.quantity, c.description, c.created_at
FROM last_order_changes l LEFT JOIN current_orders c USING (order_id)
