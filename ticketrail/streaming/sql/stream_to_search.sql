-- uses: live_order_search
-- swaps: named_orders for order_lakehouse_stream
SELECT * FROM live_order_search
