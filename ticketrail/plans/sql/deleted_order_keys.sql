-- uses: order_changes, current_orders
SELECT order_id, count(*) AS delete_messages, max(lsn) AS last_delete_lsn,
       order_id IN (SELECT order_id FROM current_orders) AS is_live
FROM order_changes
WHERE op = 'd'
GROUP BY order_id
