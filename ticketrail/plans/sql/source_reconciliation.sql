-- uses: order_changes
WITH replayed AS (
    SELECT * FROM order_changes WHERE committed_at < '2025-03-24'
    QUALIFY step = max(step) OVER (PARTITION BY order_id) AND op <> 'd'
)
SELECT coalesce(o.id, r.id) AS order_id,
       CASE WHEN r.id IS NULL THEN 'missing' WHEN o.id IS NULL THEN 'extra' ELSE 'different' END AS problem,
       CASE WHEN problem = 'different' THEN concat_ws(',',
           CASE WHEN o.customer_id IS DISTINCT FROM r.customer_id THEN 'customer_id' END,
           CASE WHEN o.restaurant_id IS DISTINCT FROM r.restaurant_id THEN 'restaurant_id' END,
           CASE WHEN o.menu_item_id IS DISTINCT FROM r.menu_item_id THEN 'menu_item_id' END,
           CASE WHEN o.quantity IS DISTINCT FROM r.quantity THEN 'quantity' END,
           CASE WHEN o.description IS DISTINCT FROM r.description THEN 'description' END,
           CASE WHEN epoch_us(o.created_at) IS DISTINCT FROM r.created_us THEN 'created_at' END) END AS fields
FROM food_orders o FULL JOIN replayed r ON r.id = o.id
WHERE fields IS DISTINCT FROM ''
