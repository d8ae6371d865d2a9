WITH current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), lines AS (
    SELECT order_id, placed_at, account_id, generate_subscripts(basket, 1)::INT AS line_no,
           unnest(basket, recursive := true)
    FROM current_orders
    WHERE order_status <> 'cancelled'
)
SELECT order_id, line_no, placed_at::DATE AS order_date, account_id,
       (SELECT CASE WHEN change_type <> 'delete' THEN c.tier END
        FROM account_changes c
        WHERE c.account_id = lines.account_id AND changed_at <= placed_at
        ORDER BY changed_at DESC, change_id DESC
        LIMIT 1) AS tier,
       sku, brand, category_name, qty, qty * unit_cents AS line_cents
FROM lines
LEFT JOIN products USING (sku)
LEFT JOIN categories USING (category_id)
WHERE sku IS NOT NULL AND qty > 0 AND unit_cents >= 0
