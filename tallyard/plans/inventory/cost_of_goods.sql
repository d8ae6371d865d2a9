WITH numbered AS (
    SELECT *, sum(units) OVER (PARTITION BY depot, sku, move_type ORDER BY moved_at, move_id) AS last_unit
    FROM (SELECT DISTINCT * FROM stock_moves WHERE units > 0)
), receipts AS (
    SELECT *, CASE WHEN currency = 'EUR' THEN 1 ELSE (
                  SELECT arg_max(eur_per_unit, rate_date) FROM fx_rates
                  WHERE currency = r.currency AND rate_date BETWEEN moved_at::DATE - 7 AND moved_at::DATE
              ) END * unit_cost::DECIMAL(20, 2) AS unit_euros
    FROM numbered r
    WHERE move_type = 'receipt'
), issues AS (
    SELECT i.move_id, i.depot, i.moved_at, i.units, unit_euros,
           least(i.last_unit, r.last_unit) - greatest(i.last_unit - i.units, r.last_unit - r.units) AS shared
    FROM numbered i
    LEFT JOIN receipts r ON r.depot = i.depot AND r.sku = i.sku
        AND r.last_unit > i.last_unit - i.units AND i.last_unit > r.last_unit - r.units
    WHERE i.move_type = 'issue'
), costed AS (
    SELECT depot, moved_at, units, coalesce(sum(shared) FILTER (unit_euros IS NOT NULL), 0) AS priced,
           coalesce(sum(shared::INT * unit_euros), 0) AS euros
    FROM issues
    GROUP BY move_id, depot, moved_at, units
)
SELECT depot, date_trunc('month', moved_at)::DATE AS issue_month, sum(units)::BIGINT AS units,
       sum(units - priced)::BIGINT AS unpriced_units, round(sum(euros) * 100)::BIGINT AS cost_cents
FROM costed
GROUP BY depot, issue_month
