WITH parsed AS (
    SELECT DISTINCT message_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc,
           -- The same document with every -0 made -1, as a minus sign spoils a count.
           CASE WHEN json_valid(payload) THEN replace(payload, '-0', '-1')::JSON END AS numbers
    FROM offer_messages
), typed AS (
    SELECT message_id, received_at, doc, (numbers -> '$.v')::VARCHAR AS v,
           CASE WHEN json_type(doc, '$.seller') = 'VARCHAR' THEN nullif(doc ->> '$.seller', '') END AS seller,
           CASE WHEN json_type(doc, '$.sku') = 'VARCHAR' THEN nullif(doc ->> '$.sku', '') END AS sku,
           try_cast(CASE v
               WHEN '1' THEN replace(regexp_extract(doc -> '$.price', '^"([0-9]{1,9}\.[0-9]{2})"$', 1), '.', '')
               WHEN '2' THEN regexp_extract(numbers -> '$.price.cents', '^[0-9]{1,9}$')
           END AS BIGINT) AS price_cents,
           try_cast(regexp_extract(numbers -> '$.stock', '^[0-9]{1,9}$') AS INT) AS stock
    FROM parsed
), live AS (
    SELECT * FROM typed
    WHERE seller IS NOT NULL AND sku IS NOT NULL AND price_cents IS NOT NULL AND stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller, sku ORDER BY received_at DESC, message_id DESC) = 1 AND stock > 0
)
SELECT sku, seller, price_cents, stock, count(*) OVER (PARTITION BY sku) AS live_offers
FROM live
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY price_cents, seller) = 1
