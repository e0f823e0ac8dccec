-- uses: order_events
SELECT op, count(*) AS count, count(order_id) AS with_id FROM order_events GROUP BY op
