-- uses: order_search, named_orders
-- swaps: named_orders for order_lakehouse_stream
SELECT search_id, place, order_id, score, o.* EXCLUDE (order_id) FROM order_search JOIN named_orders o USING (order_id)
