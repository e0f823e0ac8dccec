-- uses: order_changes
WITH live AS (
    SELECT day, restaurant_id
    FROM (SELECT DISTINCT committed_at::DATE AS day FROM order_changes) JOIN order_changes ON committed_at::DATE <= day
    QUALIFY step = max(step) OVER (PARTITION BY day, order_id) AND op <> 'd'
)
SELECT day, category, count(*) AS live_orders
FROM live LEFT JOIN restaurants r ON r.id = restaurant_id
GROUP BY ALL
