SELECT visitor_id, count(*) AS hit_count, count(*) FILTER (hit_type = 'purchase') AS purchase_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       last(sku ORDER BY ts, hit_id) FILTER (ts IS NOT NULL AND sku IS NOT NULL) AS last_sku,
       max(received_at) + INTERVAL 7 DAY < (SELECT max(received_at) FROM web_hits) AS is_dormant
FROM (SELECT DISTINCT * FROM web_hits)
WHERE visitor_id IS NOT NULL
GROUP BY visitor_id
