-- The order events that change a row. step numbers them in log order.
-- uses: order_events
SELECT * REPLACE (op[1] AS op),
       row_number() OVER (ORDER BY lsn NULLS FIRST, event_ts_ms NULLS FIRST, msg_partition, msg_offset) AS step
FROM order_events
WHERE order_id IS NOT NULL AND op IN ('c', 'u', 'r', 'create', 'update', 'read', 'd')
