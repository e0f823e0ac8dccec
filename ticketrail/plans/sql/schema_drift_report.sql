-- uses: order_events
WITH fields AS (
    SELECT received_at, unnest(json_keys(event, '$.after')) AS field, unnest(json_type(event, '$.after.*')) AS kind
    FROM order_events
    WHERE json_type(event, '$.after') = 'OBJECT'
)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       field IN ('id', 'customer_id', 'restaurant_id', 'menu_item_id', 'quantity', 'description', 'created_at') AS declared,
       count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields
GROUP BY ALL
