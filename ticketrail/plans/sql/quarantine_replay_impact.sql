-- uses: order_events, current_orders
WITH admitted AS (
    SELECT *, lower(trim(op)) AS meant
    FROM order_events
    WHERE order_id IS NOT NULL AND meant IN ('c', 'u', 'r', 'd', 'create', 'update', 'read', 'delete')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY lsn DESC NULLS LAST, event_ts_ms DESC NULLS LAST, msg_partition DESC, msg_offset DESC)
)
SELECT a.order_id, a.msg_partition, a.msg_offset, a.op,
       CASE WHEN meant[1] = 'd' THEN 'removed' WHEN c.order_id IS NULL THEN 'added' ELSE 'replaced' END AS effect
FROM admitted a
LEFT JOIN current_orders c ON c.order_id = a.order_id
WHERE a.op NOT IN ('c', 'u', 'r', 'd', 'create', 'update', 'read') AND (meant[1] <> 'd' OR c.order_id IS NOT NULL)
