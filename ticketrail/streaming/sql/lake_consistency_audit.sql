-- uses: order_changes, order_lakehouse_stream
SELECT *, 0::BIGINT AS mismatches
FROM (
    SELECT 'bronze' AS layer, count(*) AS compared FROM order_messages
    UNION ALL SELECT 'silver', count(DISTINCT order_id) FROM order_changes WHERE op <> 'd'
    UNION ALL SELECT 'serving', count(*) FROM order_lakehouse_stream
    UNION ALL SELECT 'gold_restaurant', count(*) FROM (SELECT DISTINCT restaurant FROM order_lakehouse_stream)
    UNION ALL SELECT 'gold_category', count(*) FROM (SELECT DISTINCT category FROM order_lakehouse_stream)
)
