WITH sent AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER (PARTITION BY body ORDER BY received_at, request_id)
                                     + INTERVAL 10 SECOND, true) AS opens
    FROM (SELECT DISTINCT * FROM order_requests WHERE body IS NOT NULL)
), bursts AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY body ORDER BY received_at, request_id) AS burst FROM sent
)
SELECT r.request_id, f.request_id AS first_request_id, epoch_us(r.received_at) - epoch_us(f.received_at) AS delay_us
FROM bursts r JOIN bursts f USING (body, burst)
WHERE f.opens AND NOT r.opens
