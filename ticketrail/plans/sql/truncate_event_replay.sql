-- uses: order_events
WITH log AS (
    SELECT *, row_number() OVER (ORDER BY lsn NULLS FIRST, event_ts_ms NULLS FIRST, msg_partition, msg_offset) AS step
    FROM order_events
    WHERE op = 't' OR order_id IS NOT NULL AND op IN ('c', 'u', 'r', 'create', 'update', 'read', 'd')
), judged AS (
    SELECT l.order_id, l.step,
           CASE WHEN l.op = 'd' THEN 'deleted' WHEN t.step IS NOT NULL THEN 'truncated' ELSE 'live' END AS status,
           l.lsn, CASE WHEN l.op <> 'd' THEN t.lsn END AS truncate_lsn
    FROM (FROM log WHERE op <> 't' QUALIFY step = max(step) OVER (PARTITION BY order_id)) l
    ASOF LEFT JOIN (FROM log WHERE op = 't') t ON l.step < t.step
)
SELECT j.* EXCLUDE (step), customer_id, restaurant_id, menu_item_id, quantity, description, created_at
FROM judged j LEFT JOIN log ON log.step = CASE status WHEN 'live' THEN j.step END
