-- uses: distinct_order_changes, current_orders
WITH RECURSIVE moves AS (
    SELECT d.order_id, d.lsn, max(c.order_id) AS next_id
    FROM distinct_order_changes d JOIN distinct_order_changes c ON c.lsn = d.lsn AND c.order_id <> d.order_id
    WHERE d.op = 'd' AND c.op = 'c'
    GROUP BY ALL
), links AS (
    SELECT *, (SELECT min(n.lsn) FROM moves n WHERE n.order_id = m.next_id AND n.lsn > m.lsn) AS next_lsn FROM moves m
), walks AS (
    SELECT order_id, lsn, next_id, next_id AS final_id, next_lsn, 1::BIGINT AS hops FROM links
    UNION ALL
    SELECT w.order_id, w.lsn, w.next_id, l.next_id, l.next_lsn, w.hops + 1
    FROM walks w JOIN links l ON l.order_id = w.final_id AND l.lsn = w.next_lsn
)
SELECT order_id, lsn, next_id, final_id, hops, final_id IN (SELECT order_id FROM current_orders) AS is_live
FROM walks
WHERE next_lsn IS NULL
