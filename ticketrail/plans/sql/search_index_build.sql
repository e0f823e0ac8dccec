-- uses: named_orders
WITH fields AS (
    SELECT order_id, unnest(['customer', 'menu_item', 'description', 'restaurant', 'category']) AS field,
           unnest([customer, menu_item, description, restaurant, category]) AS value
    FROM named_orders
), occurrences AS (
    SELECT field, order_id,
           unnest(CASE WHEN field IN ('restaurant', 'category') THEN [value]
                       ELSE regexp_extract_all(lower(value), '[\p{L}\p{N}_]+') END) AS term
    FROM fields
    WHERE value IS NOT NULL
)
SELECT field, term, order_id, count(*)::INTEGER AS tf, sum(count(*)) OVER (PARTITION BY field, order_id)::INTEGER AS dl
FROM occurrences
GROUP BY field, term, order_id
