-- uses: order_changes, source_reconciliation
WITH repairs AS (
    SELECT order_id,
           CASE problem WHEN 'missing' THEN 'c' WHEN 'extra' THEN 'd' ELSE 'u' END AS op,
           (SELECT coalesce(max(lsn) + 1, -9223372036854775807 - 1) FROM order_changes c
            WHERE c.order_id = r.order_id AND committed_at < TIMESTAMP '2025-03-24') AS lsn
    FROM source_reconciliation r
)
SELECT *,
       (SELECT count(*) > 0 AND count(*) FILTER (c.lsn > r.lsn OR c.lsn = r.lsn AND event_ts_ms IS NOT NULL) = 0
        FROM order_changes c WHERE c.order_id = r.order_id AND committed_at >= TIMESTAMP '2025-03-24') AS withheld
FROM repairs r
