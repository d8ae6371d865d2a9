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
), usable AS (
    SELECT *, lead(received_at, 1, 'infinity')
                  OVER (PARTITION BY seller, sku ORDER BY received_at, message_id) AS ends_at
    FROM typed
    WHERE seller IS NOT NULL AND sku IS NOT NULL AND price_cents IS NOT NULL AND stock IS NOT NULL
), instants AS (
    SELECT sku, received_at AS since FROM usable
    UNION
    SELECT sku, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))
    FROM (SELECT sku, min(received_at)::DATE AS first_day FROM usable GROUP BY sku),
         (SELECT max(received_at)::DATE AS last_day FROM offer_messages)
), stretches AS (
    SELECT sku, since::DATE AS price_date,
           (epoch_us(coalesce(lead(since) OVER (PARTITION BY sku ORDER BY since), since::DATE + 1)) - epoch_us(since))
               / 3600e6 AS hours,
           (SELECT min(price_cents) FROM usable
            WHERE sku = instants.sku AND stock > 0 AND received_at <= since AND since < ends_at) AS cents
    FROM instants
)
SELECT sku, price_date, sum(hours) AS priced_hours, min(cents) AS low_cents, max(cents) AS high_cents,
       sum(hours * cents) / sum(hours) AS mean_cents,
       min(min(cents)) OVER (PARTITION BY sku ORDER BY price_date RANGE INTERVAL 29 DAY PRECEDING) AS low_30d_cents
FROM stretches
WHERE cents IS NOT NULL
GROUP BY sku, price_date
