-- uses: distinct_order_changes
SELECT order_id, lsn,
       CASE WHEN lag(op) OVER steps <> 'd' THEN CASE op WHEN 'c' THEN 'create_on_live' END
            WHEN op = 'u' THEN 'update_on_absent' WHEN op = 'd' THEN 'delete_on_absent' END AS anomaly,
       lag(lsn) OVER steps AS previous_lsn
FROM distinct_order_changes
WINDOW steps AS (PARTITION BY order_id ORDER BY step)
QUALIFY anomaly IS NOT NULL
