-- Every order message with its row fields, each from the after image or else the before image.
-- uses: message_events
SELECT *,
       id AS order_id,
       list_transform(
           json_extract(event, [
               '$.after.customer_id', '$.before.customer_id', '$.after.restaurant_id', '$.before.restaurant_id',
               '$.after.menu_item_id', '$.before.menu_item_id', '$.after.quantity', '$.before.quantity',
               '$.after.created_at', '$.before.created_at']),
           lambda v: TRY_CAST(regexp_extract(v::VARCHAR, '^-?\d+$') AS BIGINT)) AS images,
       coalesce(images[1], images[2]) AS customer_id,
       coalesce(images[3], images[4]) AS restaurant_id,
       coalesce(images[5], images[6]) AS menu_item_id,
       coalesce(TRY_CAST(images[7] AS INTEGER), TRY_CAST(images[8] AS INTEGER)) AS quantity,
       coalesce(event ->> '$.after.description', event ->> '$.before.description') AS description,
       coalesce(images[9], images[10]) AS created_us,
       make_timestamp(created_us - created_us % 1000000) AS created_at
FROM message_events
WHERE is_order
