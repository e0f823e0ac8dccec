-- uses: order_lakehouse_stream
SELECT row_number() OVER (ORDER BY count(*) DESC, restaurant NULLS LAST) AS place, restaurant, count(*) AS total_orders
FROM order_lakehouse_stream
GROUP BY restaurant
