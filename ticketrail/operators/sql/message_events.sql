-- Every message with its event: the payload of a JSON object, or else the object itself.
-- DuckDB's JSON reader takes trailing commas, NaN and Infinity, so those are ruled out separately.
WITH texts AS (
    SELECT *, decode(msg_value) AS json
    FROM (SELECT true AS is_order, * FROM order_messages UNION ALL SELECT false, * FROM dimension_messages)
), objects AS (
    SELECT *, CASE WHEN json_valid(json) AND regexp_matches(json, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(json, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
                   THEN json::JSON END AS value
    FROM texts
), events AS (
    SELECT * EXCLUDE (value),
           CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN value -> '$.payload' ELSE value END AS event
    FROM objects
)
-- A JSON value written out is an integer only if it is nothing but digits; a string keeps its quotes.
SELECT *,
       event ->> '$.op' AS op,
       list_transform(
           json_extract(event, ['$.ts_ms', '$.source.lsn', '$.source.txId', '$.source.ts_ms', '$.after.id', '$.before.id']),
           lambda v: TRY_CAST(regexp_extract(v::VARCHAR, '^-?\d+$') AS BIGINT)) AS numbers,
       numbers[1] AS event_ts_ms,
       numbers[2] AS lsn,
       numbers[3] AS tx_id,
       numbers[4] AS commit_ms,
       coalesce(numbers[5], numbers[6]) AS id,
       epoch_ms(commit_ms) AS committed_at,
       time_bucket(INTERVAL 10 SECOND, received_at, TIMESTAMP '1970-01-01') AS batch_start
FROM events
