-- uses: order_changes
WITH arrivals AS (
    SELECT msg_partition, msg_offset, order_id, lsn,
           row_number() OVER (PARTITION BY order_id, lsn ORDER BY received_at, msg_partition, msg_offset) AS copy,
           max(lsn) OVER (PARTITION BY order_id ORDER BY received_at, msg_partition, msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_lsn
    FROM order_changes
)
SELECT msg_partition, msg_offset, order_id, lsn, CASE WHEN copy > 1 THEN 'repeated' ELSE 'late' END AS kind, newest_lsn
FROM arrivals
WHERE copy > 1 OR newest_lsn > lsn OR (lsn IS NULL AND newest_lsn IS NOT NULL)
