WITH steps AS (
    SELECT lag(order_status) OVER history AS from_status, order_status AS to_status,
           revision - lag(revision, 1, 0) OVER history > 1 AS skipped,
           received_at < lag(received_at) OVER history AS early
    FROM (SELECT DISTINCT * FROM shop_orders)
    WINDOW history AS (PARTITION BY order_id ORDER BY revision)
)
SELECT from_status, to_status, count(*) AS steps, count(*) FILTER (skipped) AS skipped_revision,
       count(*) FILTER (early) AS came_early
FROM steps
GROUP BY ALL
