-- uses: order_events
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY received_at, msg_partition, msg_offset)::INTEGER AS place FROM order_events
)
SELECT 'raw' AS stage, place, msg_partition, msg_offset, json, NULL AS op, NULL AS order_id FROM placed WHERE place <= 20
UNION ALL
SELECT 'parsed', place, msg_partition, msg_offset, NULL, op, order_id FROM placed WHERE place <= 50
