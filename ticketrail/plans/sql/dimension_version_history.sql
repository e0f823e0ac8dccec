-- uses: dimension_changes
WITH distinct_changes AS (
    SELECT *, to_json([name, email, category, restaurant_id::VARCHAR, price::VARCHAR])::VARCHAR AS content
    FROM dimension_changes
    QUALIFY step = max(step) OVER (PARTITION BY source_table, id, lsn)
), turns AS (
    SELECT * FROM distinct_changes
    WINDOW steps AS (PARTITION BY source_table, id ORDER BY step)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER steps = 'd' OR lag(content) OVER steps <> content
)
SELECT source_table, id, count(*) FILTER (op <> 'd') OVER history AS version, name, email, category, restaurant_id, price,
       committed_at AS valid_from, lead(committed_at) OVER history AS valid_to, lead(op) OVER history IS NULL AS is_current
FROM turns
WINDOW history AS (PARTITION BY source_table, id ORDER BY step)
QUALIFY op <> 'd'
