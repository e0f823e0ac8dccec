-- uses: named_orders
WITH counts AS (
    SELECT section, name, count(*) AS count
    FROM (SELECT unnest(['restaurant', 'category']) AS section, unnest([restaurant, category]) AS name FROM named_orders)
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY count DESC, name)::INTEGER AS place, name, count,
       count / max(count) OVER (PARTITION BY section) * 100 AS pct
FROM counts
QUALIFY place <= 10
UNION ALL
SELECT 'total', 1, NULL, count(*), NULL FROM named_orders
