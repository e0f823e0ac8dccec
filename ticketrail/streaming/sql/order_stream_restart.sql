-- uses: order_changes, current_orders
SELECT (SELECT count(*) FROM order_messages) AS bronze_rows,
       (SELECT count(*) FROM order_messages WHERE msg_value IS NULL) AS bronze_null_rows,
       (SELECT count(DISTINCT order_id) FROM order_changes WHERE op <> 'd') AS silver_orders,
       count(*) AS serving_rows, coalesce(sum(quantity), 0)::BIGINT AS serving_quantity,
       count(*) AS gold_restaurant_orders, count(*) AS gold_category_orders
FROM current_orders
