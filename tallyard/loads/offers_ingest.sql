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
), checked AS (
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                   WHEN coalesce(v, '') NOT IN ('1', '2') THEN 'bad_version'
                   WHEN seller IS NULL OR sku IS NULL THEN 'bad_key'
                   WHEN price_cents IS NULL THEN 'bad_price'
              END AS reason
    FROM typed
)
SELECT message_id, seller, sku, price_cents, stock,
       list_sort(list_filter(json_keys(doc), lambda k: k NOT IN ('v', 'seller', 'sku', 'price', 'stock'))) AS extra_keys
FROM checked
WHERE reason IS NULL
UNION ALL BY NAME
SELECT message_id, reason FROM checked WHERE reason IS NOT NULL
