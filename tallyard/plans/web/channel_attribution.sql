WITH hits AS (
    SELECT DISTINCT * FROM web_hits WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
), current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), conversions AS (
    SELECT order_id, visitor_id, ts, coalesce(total_cents, 0) AS worth
    FROM hits
    JOIN current_orders USING (order_id)
    WHERE hit_type = 'purchase' AND order_status <> 'cancelled'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, hit_id) = 1
), touches AS (
    SELECT c.order_id, worth, coalesce(t.channel, 'direct') AS channel,
           row_number() OVER (PARTITION BY c.order_id ORDER BY t.ts, t.hit_id) AS place,
           count(*) OVER (PARTITION BY c.order_id) AS places
    FROM conversions c
    LEFT JOIN (FROM hits WHERE channel IS NOT NULL) t
        ON t.visitor_id = c.visitor_id AND t.ts BETWEEN c.ts - INTERVAL 30 DAY AND c.ts
)
SELECT channel, count(DISTINCT order_id) AS conversions,
       sum(CASE WHEN place = 1 THEN worth ELSE 0 END)::BIGINT AS first_cents,
       sum(CASE WHEN place = places THEN worth ELSE 0 END)::BIGINT AS last_cents,
       sum(worth / places) AS linear_cents
FROM touches
GROUP BY channel
