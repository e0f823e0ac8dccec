-- uses: order_events, order_changes
SELECT msg_partition, msg_offset, received_at, msg_key, json FROM order_events WHERE received_at >= '2025-03-17'
UNION ALL
SELECT msg_partition, msg_offset, received_at, msg_key, json FROM order_changes WHERE received_at < '2025-03-17'
QUALIFY step = max(step) OVER (PARTITION BY order_id)
