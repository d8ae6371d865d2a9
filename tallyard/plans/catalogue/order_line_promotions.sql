WITH current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), lines AS (
    SELECT order_id, placed_at, generate_subscripts(basket, 1)::INT AS line_no, unnest(basket, recursive := true)
    FROM current_orders
    WHERE order_status <> 'cancelled'
)
SELECT order_id, line_no, lines.sku, count(p.promo_id) AS promo_count,
       first(p.promo_id ORDER BY p.percent_off DESC, p.promo_id) AS promo_id, max(p.percent_off) AS percent_off
FROM lines
LEFT JOIN (FROM promotions WHERE percent_off IS NOT NULL) p
    ON p.sku = lines.sku AND starts_at <= placed_at AND coalesce(ends_at, 'infinity') > placed_at
WHERE lines.sku IS NOT NULL
GROUP BY ALL
