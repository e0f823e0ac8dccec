-- The changes on the three dimension topics, prices decoded. step numbers them in log order.
-- uses: message_events
WITH changes AS (
    SELECT *,
           split_part(topic, '.', 3) AS source_table,
           list_transform(json_extract(event, ['$.after.restaurant_id', '$.before.restaurant_id']),
                          lambda v: TRY_CAST(regexp_extract(v::VARCHAR, '^-?\d+$') AS BIGINT)) AS owners,
           list_transform(json_extract(event, ['$.after.price', '$.before.price']),
                          lambda v: hex(from_base64(regexp_extract(
                              v::VARCHAR, '^"((?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?)"$', 1)))) AS digits,
           list_transform(digits, lambda d: CASE WHEN length(d) BETWEEN 1 AND 16 THEN TRY_CAST(
               (('0x' || d)::UBIGINT::HUGEINT - CASE WHEN d >= '8' THEN 1::HUGEINT << (4 * length(d)) ELSE 0 END)
               * 0.01 AS DECIMAL(10, 2)) END) AS prices
    FROM message_events
    WHERE NOT is_order AND id IS NOT NULL AND op IN ('c', 'u', 'r', 'create', 'update', 'read', 'd')
      AND topic IN ('dining.public.customers', 'dining.public.restaurants', 'dining.public.menu_items')
)
SELECT source_table, id, lsn, committed_at, op[1] AS op,
       coalesce(event ->> '$.after.name', event ->> '$.before.name') AS name,
       CASE source_table WHEN 'customers'
            THEN coalesce(event ->> '$.after.email', event ->> '$.before.email') END AS email,
       CASE source_table WHEN 'restaurants'
            THEN coalesce(event ->> '$.after.category', event ->> '$.before.category') END AS category,
       CASE source_table WHEN 'menu_items' THEN coalesce(owners[1], owners[2]) END AS restaurant_id,
       CASE source_table WHEN 'menu_items' THEN coalesce(prices[1], prices[2]) END AS price,
       row_number() OVER (ORDER BY lsn NULLS FIRST, event_ts_ms NULLS FIRST, msg_partition, msg_offset) AS step
FROM changes
