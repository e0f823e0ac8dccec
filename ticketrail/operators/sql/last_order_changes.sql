-- Each order's last change.
-- uses: order_changes
SELECT * FROM order_changes QUALIFY step = max(step) OVER (PARTITION BY order_id)
