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
), periods AS (
    SELECT o.move_id, o.depot, o.sku, o.moved_at AS started_at, c.moved_at AS ended_at,
           o.place AS opens, c.place AS closes
    FROM (FROM balanced WHERE earlier > 0 AND balance <= 0) o
    ASOF LEFT JOIN (FROM balanced WHERE balance > 0) c ON c.depot = o.depot AND c.sku = o.sku AND o.place < c.place
)
SELECT p.move_id, p.depot, p.sku, started_at, ended_at, min(balance)::BIGINT AS lowest_units,
       coalesce(sum(units) FILTER (move_type = 'issue' AND place > opens), 0)::BIGINT AS issued_units
FROM periods p
JOIN balanced m ON m.depot = p.depot AND m.sku = p.sku AND place >= opens AND (closes IS NULL OR place < closes)
GROUP BY ALL
