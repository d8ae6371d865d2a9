WITH timely AS (
    SELECT DISTINCT * FROM web_hits WHERE abs(epoch_us(ts) - epoch_us(received_at)) <= 7200000000
)
SELECT c.hit_id AS click_id, p.hit_id AS purchase_id, c.visitor_id, c.ts AS click_ts, p.ts AS purchase_ts,
       c.sku, p.order_id
FROM timely c
JOIN timely p ON p.visitor_id = c.visitor_id AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR
WHERE c.hit_type = 'click' AND p.hit_type = 'purchase'
