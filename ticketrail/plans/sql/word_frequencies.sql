-- uses: order_words
SELECT word, count(*) AS count, count(DISTINCT order_id) AS total_orders, count(DISTINCT restaurant_id) AS restaurants
FROM order_words
GROUP BY word
