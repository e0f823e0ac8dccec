-- uses: search_index_build, search_terms, searches, named_orders
WITH hits AS (
    SELECT DISTINCT search_id, order_id FROM search_terms JOIN search_index_build USING (field, term)
), counts AS (
    SELECT search_id, facet, name, count(*) AS count
    FROM (
        SELECT search_id, unnest(['restaurant', 'category']) AS facet, unnest([restaurant, category]) AS name
        FROM hits JOIN named_orders USING (order_id)
    )
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT search_id, facet, row_number() OVER (PARTITION BY search_id, facet ORDER BY count DESC, name)::INTEGER AS place,
       name, count
FROM counts
QUALIFY place <= 10
UNION ALL
SELECT search_id, 'total', 1, NULL, count(order_id) FROM searches LEFT JOIN hits USING (search_id) GROUP BY search_id
