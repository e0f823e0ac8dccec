-- Of the changes that share an order and a log sequence number, the last.
-- uses: order_changes
SELECT * FROM order_changes QUALIFY step = max(step) OVER (PARTITION BY order_id, lsn)
