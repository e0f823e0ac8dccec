-- uses: named_orders
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, order_id) AS place, order_id AS id,
       customer, restaurant, menu_item, quantity, description, created_at
FROM named_orders
WHERE customer IS NOT NULL AND restaurant IS NOT NULL AND menu_item IS NOT NULL
