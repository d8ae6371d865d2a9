WITH current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
)
SELECT placed_at::DATE AS order_date, ship_to.country AS country, count(*) AS order_count,
       count(DISTINCT account_id) AS buyers, coalesce(sum(total_cents), 0)::BIGINT AS gross_cents,
       coalesce(sum(total_cents) FILTER (order_status = 'returned'), 0)::BIGINT AS returned_cents
FROM current_orders
WHERE order_status <> 'cancelled'
GROUP BY ALL
