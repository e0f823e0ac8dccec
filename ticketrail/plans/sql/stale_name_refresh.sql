-- uses: named_orders, dimension_changes
WITH newer AS (
    SELECT * FROM dimension_changes WHERE committed_at >= '2025-03-21'
    QUALIFY step = max(step) OVER (PARTITION BY source_table, id)
), stored AS (
    SELECT order_id,
           unnest(['customer', 'restaurant', 'category', 'menu_item']) AS field,
           unnest(['customers', 'restaurants', 'restaurants', 'menu_items']) AS source_table,
           unnest([customer_id, restaurant_id, restaurant_id, menu_item_id]) AS id,
           unnest([customer, restaurant, category, menu_item]) AS stored_value
    FROM named_orders
)
SELECT order_id, field, stored_value,
       CASE WHEN op = 'd' THEN NULL WHEN field = 'category' THEN category ELSE name END AS fresh_value
FROM stored JOIN newer USING (source_table, id)
WHERE stored_value IS DISTINCT FROM fresh_value
