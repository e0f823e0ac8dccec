-- uses: dimension_changes
WITH RECURSIVE accounts AS (
    SELECT id, trim(lower(email), ' ') AS address FROM customers
    UNION
    SELECT id, trim(lower(email), ' ') FROM dimension_changes WHERE source_table = 'customers' AND op <> 'd'
), links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM accounts a JOIN accounts b USING (address)
    WHERE address NOT IN ('', 'nobody@post.example')
), reached AS (
    SELECT id, id AS other FROM accounts
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id AS customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
