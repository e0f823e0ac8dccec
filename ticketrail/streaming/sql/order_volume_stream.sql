-- uses: distinct_order_changes
SELECT window_start, category, count(*) AS new_orders, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, committed_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           category, quantity
    FROM distinct_order_changes LEFT JOIN restaurants r ON r.id = restaurant_id
    WHERE op = 'c' AND committed_at IS NOT NULL
)
GROUP BY ALL
