WITH current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), accounts AS (
    SELECT account_id, (DATE '2024-07-01' - max(placed_at)::DATE)::INT AS recency_days, count(*) AS order_count,
           coalesce(sum(total_cents), 0)::BIGINT AS spend_cents
    FROM current_orders
    WHERE order_status <> 'cancelled' AND account_id IS NOT NULL
    GROUP BY account_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM accounts
