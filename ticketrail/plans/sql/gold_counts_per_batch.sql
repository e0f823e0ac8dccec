-- uses: batch_upserts
SELECT batch_start, dimension, name, count(*) AS total_orders
FROM (
    SELECT batch_start, unnest(['restaurant', 'category']) AS dimension, unnest([r.name, r.category]) AS name
    FROM batch_upserts o LEFT JOIN restaurants r ON r.id = o.restaurant_id
)
GROUP BY ALL
