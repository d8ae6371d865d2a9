WITH moves AS (
    SELECT *, count(*) FILTER (move_type = 'stocktake') OVER shelf AS stocktakes, row_number() OVER shelf AS place
    FROM (SELECT DISTINCT * FROM stock_moves WHERE units >= 0 AND move_type IN ('receipt', 'issue', 'stocktake'))
    WINDOW shelf AS (PARTITION BY depot, sku ORDER BY moved_at, move_id)
), summed AS (
    SELECT *, sum(CASE WHEN move_type = 'issue' THEN -units ELSE units END)
                  OVER (PARTITION BY depot, sku, stocktakes ORDER BY place) AS balance
    FROM moves
), balanced AS (
    SELECT *, lag(balance, 1, 0) OVER (PARTITION BY depot, sku ORDER BY place) AS earlier FROM summed
)
SELECT depot, sku, moved_at::DATE AS stock_date,
       coalesce(sum(units) FILTER (move_type = 'receipt'), 0)::BIGINT AS received,
       coalesce(sum(units) FILTER (move_type = 'issue'), 0)::BIGINT AS issued,
       coalesce(sum(units - earlier) FILTER (move_type = 'stocktake'), 0)::BIGINT AS adjusted,
       arg_max(balance, place)::BIGINT AS closing_units
FROM balanced
GROUP BY ALL
