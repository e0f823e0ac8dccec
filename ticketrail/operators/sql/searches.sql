-- The search texts that are not blank, without outer white space.
SELECT *
FROM (SELECT search_id, regexp_replace(q, '^[\pZ\x09-\x0D\x85]+|[\pZ\x09-\x0D\x85]+$', '', 'g') AS q FROM search_requests)
WHERE q <> ''
