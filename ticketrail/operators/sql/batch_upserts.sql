-- Each order's last upsert in every ten-second batch.
-- uses: order_changes
SELECT * FROM order_changes WHERE op <> 'd' QUALIFY step = max(step) OVER (PARTITION BY batch_start, order_id)
