-- uses: distinct_order_changes
SELECT order_id, count(*) FILTER (op <> 'd') OVER steps AS version, lsn,
       customer_id, restaurant_id, menu_item_id, quantity, description,
       committed_at AS valid_from, lead(committed_at) OVER steps AS valid_to,
       lead(CASE op WHEN 'd' THEN 'delete' ELSE 'upsert' END) OVER steps AS ended_by
FROM distinct_order_changes
WINDOW steps AS (PARTITION BY order_id ORDER BY step)
QUALIFY op <> 'd'
