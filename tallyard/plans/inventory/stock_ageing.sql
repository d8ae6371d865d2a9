WITH moves AS (
    SELECT DISTINCT * FROM stock_moves WHERE units > 0 AND moved_at < '2024-07-01'
), receipts AS (
    SELECT depot, DATE '2024-07-01' - moved_at::DATE AS age,
           least(units, sum(units) OVER (PARTITION BY depot, sku ORDER BY moved_at, move_id) - (
               SELECT coalesce(sum(units), 0) FROM moves WHERE move_type = 'issue' AND depot = r.depot AND sku = r.sku
           ))::INT AS remaining,
           CASE WHEN currency = 'EUR' THEN 1 ELSE (
               SELECT arg_max(eur_per_unit, rate_date) FROM fx_rates
               WHERE currency = r.currency AND rate_date BETWEEN moved_at::DATE - 7 AND moved_at::DATE
           ) END * unit_cost::DECIMAL(20, 2) AS unit_euros
    FROM moves r
    WHERE move_type = 'receipt'
)
SELECT depot, (age // 30 * 30)::INT AS min_age_days, sum(remaining)::BIGINT AS units,
       coalesce(sum(remaining) FILTER (unit_euros IS NULL), 0)::BIGINT AS unpriced_units,
       round(coalesce(sum(remaining * unit_euros), 0) * 100)::BIGINT AS cost_cents
FROM receipts
WHERE remaining > 0
GROUP BY depot, min_age_days
