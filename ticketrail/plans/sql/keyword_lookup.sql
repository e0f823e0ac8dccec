-- uses: named_orders, searches
SELECT search_id, field, order_id
FROM (
    SELECT order_id, unnest(['restaurant', 'category', 'customer', 'menu_item']) AS field,
           unnest([restaurant, category, customer, menu_item]) AS q
    FROM named_orders
) JOIN searches USING (q)
