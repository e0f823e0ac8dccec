-- uses: order_search
SELECT * FROM order_search
