-- uses: distinct_order_changes
SELECT order_id, c.lsn AS create_lsn, d.lsn AS delete_lsn, c.customer_id, c.restaurant_id,
       d.commit_ms - c.commit_ms AS lifetime_ms
FROM distinct_order_changes c JOIN distinct_order_changes d USING (order_id)
WHERE c.op = 'c' AND d.op = 'd' AND d.lsn > c.lsn AND lifetime_ms BETWEEN 0 AND 600000
