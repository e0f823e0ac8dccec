-- uses: staged_dimension_load, staged_order_load, staged_objects
WITH existing AS (
    SELECT 'customers' AS target_table, id FROM customers UNION ALL SELECT 'restaurants', id FROM restaurants
    UNION ALL SELECT 'menu_items', id FROM menu_items UNION ALL SELECT 'orders', id FROM food_orders
), valid AS (
    FROM staged_objects
    WHERE row_id IN (SELECT row_id FROM staged_dimension_load WHERE status = 'ok'
                     UNION ALL SELECT row_id FROM staged_order_load WHERE status = 'ok')
), roots AS (
    SELECT target_table, id FROM existing
    UNION SELECT target_table, id FROM valid WHERE target_table IN ('customers', 'restaurants')
), parents AS (
    FROM roots
    UNION SELECT target_table, id FROM valid
    WHERE target_table = 'menu_items'
      AND (restaurant_id IS NULL OR restaurant_id IN (SELECT id FROM roots WHERE target_table = 'restaurants'))
), sound AS (
    FROM valid
    WHERE target_table IN ('customers', 'restaurants')
       OR (restaurant_id IS NULL OR restaurant_id IN (SELECT id FROM parents WHERE target_table = 'restaurants'))
      AND (target_table = 'menu_items'
           OR (customer_id IS NULL OR customer_id IN (SELECT id FROM parents WHERE target_table = 'customers'))
          AND (menu_item_id IS NULL OR menu_item_id IN (SELECT id FROM parents WHERE target_table = 'menu_items')))
)
SELECT s.row_id, s.target_table,
       CASE WHEN v.id IS NULL THEN 'invalid'
            WHEN EXISTS (FROM existing e WHERE e.target_table = s.target_table AND e.id = v.id)
              OR EXISTS (FROM sound e WHERE e.target_table = s.target_table AND e.id = v.id AND e.row_id < s.row_id)
            THEN 'duplicate_key'
            WHEN s.row_id IN (SELECT row_id FROM sound) THEN 'loaded'
            ELSE 'missing_parent' END AS status,
       v.id
FROM staged_objects s LEFT JOIN valid v USING (row_id)
WHERE s.target_table IN ('customers', 'restaurants', 'menu_items', 'orders')
