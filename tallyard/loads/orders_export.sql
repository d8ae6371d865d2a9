WITH current_orders AS (
    SELECT *, date_trunc('month', placed_at)::DATE AS order_month
    FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), records AS (
    SELECT 'orders' AS data_set, order_month, total_cents AS cents, remark AS text FROM current_orders
    UNION ALL
    SELECT 'lines', order_month, qty * unit_cents, sku
    FROM (SELECT order_month, unnest(basket, recursive := true) FROM current_orders)
)
SELECT data_set, order_month, count(*) AS record_count, coalesce(sum(cents), 0)::BIGINT AS amount_cents,
       count(text) AS text_count, coalesce(sum(length(text)), 0)::BIGINT AS text_length
FROM records
GROUP BY ALL
