-- uses: staged_objects
WITH taken AS (
    SELECT 'orders' AS target_table, id FROM food_orders
    UNION ALL SELECT 'customers', id FROM customers
    UNION ALL SELECT 'restaurants', id FROM restaurants
    UNION ALL SELECT 'menu_items', id FROM menu_items
)
SELECT s.target_table, s.id,
       CASE WHEN s.id IS NULL THEN 'null_key' WHEN count(t.id) > 0 THEN 'taken' WHEN count(*) > 1 THEN 'repeated' END AS problem,
       count(*) AS staged, min(row_id) AS first_row_id
FROM staged_objects s LEFT JOIN taken t ON t.target_table = s.target_table AND t.id = s.id
WHERE written IS NOT NULL AND s.target_table IN ('orders', 'customers', 'restaurants', 'menu_items')
GROUP BY s.target_table, s.id
HAVING problem IS NOT NULL
