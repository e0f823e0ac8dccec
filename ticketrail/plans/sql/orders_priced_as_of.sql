-- uses: dimension_changes
SELECT o.id AS order_id, o.menu_item_id, o.quantity,
       CASE WHEN op <> 'd' THEN name END AS menu_item,
       CASE WHEN op <> 'd' THEN price END AS unit_price,
       (o.quantity * unit_price::DECIMAL(38, 2))::DECIMAL(21, 2) AS amount
FROM food_orders o
LEFT JOIN dimension_changes c ON c.source_table = 'menu_items' AND c.id = o.menu_item_id AND c.committed_at <= o.created_at
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY step DESC) = 1
