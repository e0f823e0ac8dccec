-- uses: order_events
SELECT msg_partition, msg_offset, op, order_id, customer_id, restaurant_id, menu_item_id, quantity, description,
       created_us AS created_at, event_ts_ms, lsn, tx_id,
       event ->> '$.source.table' AS source_table, event ->> '$.source.snapshot' AS snapshot
FROM order_events
