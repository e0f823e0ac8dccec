-- uses: analytics_summary
-- swaps: named_orders for order_lakehouse_stream
SELECT * FROM analytics_summary
