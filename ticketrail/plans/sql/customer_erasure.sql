-- uses: order_changes, dimension_changes
WITH erased AS (
    SELECT id AS customer_id, committed_at AS erased_at FROM dimension_changes WHERE source_table = 'customers'
    QUALIFY step = max(step) OVER (PARTITION BY id) AND op = 'd'
)
SELECT e.customer_id, e.erased_at, count(DISTINCT c.order_id) AS total_orders,
       count(c.order_id) AS changes_blanked, count(c.description) AS descriptions_blanked
FROM erased e
LEFT JOIN (SELECT DISTINCT customer_id, order_id FROM order_changes) owned ON owned.customer_id = e.customer_id
LEFT JOIN order_changes c ON c.order_id = owned.order_id
GROUP BY ALL
