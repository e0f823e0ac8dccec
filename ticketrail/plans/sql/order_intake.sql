-- uses: posted_requests
WITH checked AS (
    SELECT *,
           CASE WHEN written IS NULL THEN 'malformed'
                WHEN customer_id IS NULL OR restaurant_id IS NULL OR menu_item_id IS NULL
                  OR quantity IS NULL OR description IS NULL THEN 'invalid_field'
                WHEN customer_id NOT IN (SELECT id FROM customers) THEN 'unknown_customer'
                WHEN restaurant_id NOT IN (SELECT id FROM restaurants) THEN 'unknown_restaurant'
                WHEN menu_item_id NOT IN (SELECT id FROM menu_items) THEN 'unknown_menu_item'
                ELSE 'accepted' END AS status
    FROM posted_requests
)
SELECT request_id, status,
       (SELECT coalesce(max(id), 0) FROM food_orders) + row_number() OVER (ORDER BY received_at, request_id) AS order_id,
       customer_id, restaurant_id, menu_item_id, quantity, description, received_at AS created_at
FROM checked
WHERE status = 'accepted'
UNION ALL BY NAME
SELECT request_id, status FROM checked WHERE status <> 'accepted'
