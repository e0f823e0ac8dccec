-- uses: last_order_changes
SELECT order_id, CASE op WHEN 'd' THEN 'delete' ELSE 'index' END AS action FROM last_order_changes
