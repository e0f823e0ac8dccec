-- uses: batch_upserts, last_order_changes
SELECT u.order_id, u.batch_start, u.lsn, u.customer_id, u.restaurant_id, u.menu_item_id, u.quantity, u.description,
       u.created_at,
       CASE WHEN l.op = 'd' THEN 'revived' WHEN l.lsn IS DISTINCT FROM u.lsn THEN 'outdated' ELSE 'current' END AS verdict
FROM batch_upserts u JOIN last_order_changes l USING (order_id)
WHERE u.batch_start = (SELECT max(c.batch_start) FROM order_changes c WHERE c.order_id = u.order_id)
