-- uses: search_index_build, search_terms, named_orders
WITH fields AS (
    SELECT field, count(DISTINCT order_id) AS documents, sum(tf) / count(DISTINCT order_id) AS mean_length
    FROM search_index_build GROUP BY field
), terms AS (
    SELECT field, term, count(*) AS holders FROM search_index_build GROUP BY ALL
), field_scores AS (
    SELECT search_id, order_id, field,
           sum(ln(1 + (documents - holders + 0.5) / (holders + 0.5))
               * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / mean_length))) AS score
    FROM search_terms JOIN search_index_build USING (field, term) JOIN terms USING (field, term) JOIN fields USING (field)
    GROUP BY ALL
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, order_id)::INTEGER AS place,
       order_id, score, customer, restaurant, menu_item, description
FROM (SELECT search_id, order_id, max(score) AS score FROM field_scores GROUP BY ALL) JOIN named_orders USING (order_id)
QUALIFY place <= 10
