-- uses: distinct_order_changes
SELECT tx_id, count(*) FILTER (op = 'r') AS reads, count(*) FILTER (op = 'c') AS creates,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       count(DISTINCT order_id) AS total_orders, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
       max(committed_at) AS committed_at, count(DISTINCT batch_start) AS batches
FROM distinct_order_changes
WHERE tx_id IS NOT NULL
GROUP BY tx_id
