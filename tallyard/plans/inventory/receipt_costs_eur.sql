WITH rated AS (
    SELECT move_id, m.currency, units, unit_cost,
           CASE WHEN m.currency = 'EUR' THEN moved_at::DATE ELSE r.rate_date END AS rate_date,
           (CASE WHEN m.currency = 'EUR' THEN 1 ELSE r.eur_per_unit END)::DECIMAL(12, 6) AS eur_per_unit
    FROM stock_moves m
    LEFT JOIN (FROM fx_rates WHERE eur_per_unit IS NOT NULL) r
        ON r.currency = m.currency AND r.rate_date BETWEEN moved_at::DATE - 7 AND moved_at::DATE
    WHERE move_type = 'receipt'
    QUALIFY row_number() OVER (PARTITION BY move_id ORDER BY r.rate_date DESC) = 1
)
SELECT move_id, currency, rate_date, eur_per_unit,
       round(units::DECIMAL(20, 0) * unit_cost * eur_per_unit * 100)::BIGINT AS cost_cents
FROM rated
