-- uses: distinct_order_changes
WITH creates AS (
    SELECT *, commit_ms - lag(commit_ms) OVER (PARTITION BY customer_id ORDER BY commit_ms) > 30 * 60000 AS after_pause
    FROM distinct_order_changes
    WHERE op = 'c' AND customer_id IS NOT NULL AND committed_at IS NOT NULL
)
SELECT customer_id, min(committed_at) AS session_start, max(committed_at) AS session_end, count(*) AS total_orders,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY commit_ms) AS pauses FROM creates)
GROUP BY customer_id, pauses
