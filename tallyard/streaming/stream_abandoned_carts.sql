WITH timely AS (
    SELECT DISTINCT * FROM web_hits WHERE abs(epoch_us(ts) - epoch_us(received_at)) <= 7200000000
)
SELECT hit_id, visitor_id, sku, ts AS cart_ts
FROM timely c
WHERE hit_type = 'cart' AND visitor_id IS NOT NULL AND ts + INTERVAL 48 HOUR < (SELECT max(received_at) FROM web_hits)
  AND NOT EXISTS (
      SELECT 1 FROM timely
      WHERE hit_type = 'purchase' AND visitor_id = c.visitor_id AND ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOUR
  )
