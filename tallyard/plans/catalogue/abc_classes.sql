WITH current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), revenue AS (
    SELECT sku, sum(qty * unit_cents)::BIGINT AS revenue_cents
    FROM (SELECT unnest(basket, recursive := true) FROM current_orders WHERE order_status <> 'cancelled')
    WHERE sku IS NOT NULL AND qty > 0 AND unit_cents >= 0
    GROUP BY sku
    HAVING revenue_cents > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(revenue_cents) OVER best_first AS so_far,
           sum(revenue_cents) OVER () AS overall
    FROM revenue
    WINDOW best_first AS (ORDER BY revenue_cents DESC, sku)
)
SELECT sku, revenue_cents, revenue_rank, so_far / overall AS cumulative_share,
       CASE WHEN so_far - revenue_cents < 0.8 * overall::BIGINT THEN 'A'
            WHEN so_far - revenue_cents < 0.95 * overall::BIGINT THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
