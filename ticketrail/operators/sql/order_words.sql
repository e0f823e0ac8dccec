-- Every occurrence of a word in an order's description.
-- uses: named_orders, stop_words
SELECT *
FROM (
    SELECT order_id, restaurant_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}_]+')) AS word
    FROM named_orders
)
WHERE regexp_full_match(word, '[a-z]+') AND word NOT IN (SELECT word FROM stop_words)
