-- uses: named_orders
SELECT CASE grouping(day, category, restaurant_id) WHEN 0 THEN 'restaurant' WHEN 1 THEN 'category' WHEN 3 THEN 'day'
            ELSE 'all' END AS level,
       day, category, restaurant_id, count(*) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount
FROM (SELECT *, created_at::DATE AS day FROM named_orders)
GROUP BY ROLLUP (day, category, restaurant_id)
