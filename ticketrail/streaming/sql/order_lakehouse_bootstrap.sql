-- uses: order_lakehouse_stream
SELECT * FROM order_lakehouse_stream
