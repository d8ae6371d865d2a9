WITH current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), kept AS (
    SELECT account_id, total_cents, date_trunc('month', placed_at)::DATE AS order_month,
           date_trunc('month', min(placed_at) OVER (PARTITION BY account_id))::DATE AS cohort_month
    FROM current_orders
    WHERE order_status NOT IN ('cancelled', 'returned') AND account_id IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT account_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(order_month) FROM kept))))::INT
               AS month_no
    FROM kept
    GROUP BY cohort_month
), cells AS (
    SELECT grid.cohort_month, month_no, cohort_size, count(DISTINCT account_id) AS buyers,
           coalesce(sum(total_cents), 0)::BIGINT AS spend_cents
    FROM grid
    LEFT JOIN kept ON kept.cohort_month = grid.cohort_month AND order_month = grid.cohort_month + to_months(month_no)
    GROUP BY ALL
)
SELECT *, sum(spend_cents) OVER (PARTITION BY cohort_month ORDER BY month_no) / cohort_size AS value_per_account
FROM cells
