-- uses: dimension_changes
SELECT source_table, id, lsn, name, email, category, restaurant_id, price
FROM dimension_changes
QUALIFY step = max(step) OVER (PARTITION BY source_table, id) AND op <> 'd'
