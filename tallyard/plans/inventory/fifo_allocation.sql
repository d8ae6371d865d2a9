-- Lists every single unit and matches the k-th issued with the k-th received.
WITH moves AS (
    SELECT *, (sum(units) OVER (PARTITION BY depot, sku, move_type ORDER BY moved_at, move_id))::BIGINT AS last_unit
    FROM (SELECT DISTINCT * FROM stock_moves WHERE units > 0 AND move_type IN ('receipt', 'issue'))
), single_units AS (
    SELECT *, unnest(range(last_unit - units, last_unit)) AS unit_no FROM moves
)
SELECT i.move_id AS issue_id, r.move_id AS receipt_id, depot, sku, count(*) AS units, r.unit_cost, r.currency
FROM (FROM single_units WHERE move_type = 'issue') i
LEFT JOIN (FROM single_units WHERE move_type = 'receipt') r USING (depot, sku, unit_no)
GROUP BY ALL
