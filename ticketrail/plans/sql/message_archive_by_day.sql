SELECT topic, received_at::DATE AS day, count(*) AS messages, count(*) - count(msg_value) AS tombstones,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT * FROM order_messages UNION ALL SELECT * FROM dimension_messages)
GROUP BY ALL
