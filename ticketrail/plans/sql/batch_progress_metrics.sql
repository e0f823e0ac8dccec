-- uses: order_events, order_changes
WITH states AS (
    SELECT DISTINCT order_id, batch_start,
           arg_max((op <> 'd')::INTEGER, step) OVER (PARTITION BY order_id ORDER BY batch_start) AS live
    FROM order_changes
), growth AS (
    SELECT batch_start, sum(step) AS growth
    FROM (SELECT batch_start, live - lag(live, 1, 0) OVER (PARTITION BY order_id ORDER BY batch_start) AS step FROM states)
    GROUP BY ALL
), traffic AS (
    SELECT batch_start, count(*) AS messages, count(order_id) AS valid_events,
           count(DISTINCT order_id) FILTER (op IN ('c', 'u', 'r', 'create', 'update', 'read')) AS upserted_orders,
           count(DISTINCT order_id) FILTER (op = 'd') AS deleted_orders
    FROM order_events
    GROUP BY ALL
)
SELECT traffic.*, sum(coalesce(growth.growth, 0)) OVER (ORDER BY batch_start)::BIGINT AS serving_size
FROM traffic LEFT JOIN growth USING (batch_start)
