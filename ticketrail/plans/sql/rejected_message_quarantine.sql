-- uses: order_events, order_changes
SELECT msg_partition, msg_offset, received_at,
       CASE WHEN json IS NULL THEN 'tombstone' WHEN event IS NULL THEN 'malformed'
            WHEN order_id IS NULL THEN 'no_id' ELSE 'unknown_op' END AS reason,
       json
FROM order_events ANTI JOIN order_changes USING (msg_partition, msg_offset)
