-- uses: order_words
SELECT restaurant_id, row_number() OVER (PARTITION BY restaurant_id ORDER BY count DESC, word)::INTEGER AS place,
       word, count, 14 + 30 * count / max(count) OVER (PARTITION BY restaurant_id) AS weight
FROM (SELECT restaurant_id, word, count(*) AS count FROM order_words WHERE restaurant_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 20
