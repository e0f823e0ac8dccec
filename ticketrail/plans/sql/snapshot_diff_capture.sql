SELECT coalesce(b.id, a.id) AS order_id,
       CASE WHEN b.id IS NULL THEN 'c' WHEN a.id IS NULL THEN 'd' ELSE 'u' END AS op,
       b.customer_id AS before_customer_id, b.restaurant_id AS before_restaurant_id,
       b.menu_item_id AS before_menu_item_id, b.quantity AS before_quantity,
       b.description AS before_description, b.created_at AS before_created_at,
       a.customer_id AS after_customer_id, a.restaurant_id AS after_restaurant_id,
       a.menu_item_id AS after_menu_item_id, a.quantity AS after_quantity,
       a.description AS after_description, a.created_at AS after_created_at
FROM (SELECT * FROM food_orders_prior EXCEPT SELECT * FROM food_orders) b
FULL JOIN (SELECT * FROM food_orders EXCEPT SELECT * FROM food_orders_prior) a ON a.id = b.id
