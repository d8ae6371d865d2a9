WITH days AS (
    SELECT account_id, list_sort(list(DISTINCT placed_at::DATE)) AS ordered_on
    FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
    WHERE order_status <> 'cancelled' AND account_id IS NOT NULL AND placed_at < '2024-07-01'
    GROUP BY account_id
), waits AS (
    SELECT coalesce(ordered_on[2], DATE '2024-06-30') - ordered_on[1] AS waited, len(ordered_on) > 1 AS came_back
    FROM days
), steps AS (
    SELECT waited::INT AS days_since_first, (SELECT count(*) FROM waits WHERE waited >= w.waited) AS waiting,
           count(*) AS returned
    FROM waits w
    WHERE came_back
    GROUP BY waited
)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days_since_first) AS returned_share FROM steps
