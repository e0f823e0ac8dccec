-- uses: current_orders
SELECT term, order_id, count(*)::INTEGER AS tf, sum(count(*)) OVER (PARTITION BY order_id)::INTEGER AS dl
FROM (SELECT order_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}_]+')) AS term FROM current_orders)
GROUP BY term, order_id
