-- uses: word_cloud
-- swaps: named_orders for order_lakehouse_stream
SELECT * FROM word_cloud
