WITH moves AS (
    SELECT *, count(*) FILTER (move_type = 'stocktake')
                  OVER (PARTITION BY depot, sku ORDER BY moved_at, move_id) AS stocktakes
    FROM (SELECT DISTINCT * FROM stock_moves)
    WHERE units >= 0 AND move_type IN ('receipt', 'issue', 'stocktake') AND moved_at < '2024-07-01'
), shelves AS (
    SELECT depot, sku, sum(CASE WHEN move_type = 'issue' THEN -units ELSE units END)::BIGINT AS on_hand
    FROM (FROM moves QUALIFY stocktakes = max(stocktakes) OVER (PARTITION BY depot, sku))
    GROUP BY ALL
), demand AS (
    SELECT depot, sku, on_hand, day, coalesce(sum(units), 0) AS issued
    FROM (SELECT *, DATE '2024-07-01' - unnest(range(1, 92))::INT AS day FROM shelves)
    LEFT JOIN (SELECT *, moved_at::DATE AS day FROM moves WHERE move_type = 'issue') USING (depot, sku, day)
    GROUP BY ALL
)
SELECT depot, sku, on_hand, avg(issued) AS daily_mean, stddev_samp(issued) AS daily_sd,
       ceil(round(7 * daily_mean + 1.65e0 * daily_sd * sqrt(7), 6))::BIGINT AS reorder_point,
       greatest(reorder_point - on_hand, 0) AS order_units
FROM demand
GROUP BY depot, sku, on_hand
