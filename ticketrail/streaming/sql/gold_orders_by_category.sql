-- uses: order_lakehouse_stream
SELECT row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST) AS place, category, count(*) AS total_orders
FROM order_lakehouse_stream
GROUP BY category
