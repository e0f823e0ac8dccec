-- The orders whose last change is an upsert.
-- uses: last_order_changes
SELECT * FROM last_order_changes WHERE op <> 'd'
