WITH current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), lines AS (
    SELECT DISTINCT order_id, sku
    FROM (SELECT order_id, unnest(basket, recursive := true) FROM current_orders WHERE order_status <> 'cancelled')
    WHERE sku IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS orders FROM lines
), pairs AS (
    SELECT a.sku, b.sku AS other_sku, a.orders, b.orders AS other_orders, count(*) AS pair_orders
    FROM counted a
    JOIN counted b ON a.order_id = b.order_id AND a.sku <> b.sku
    GROUP BY ALL
    HAVING pair_orders >= 2
)
SELECT sku, other_sku, (row_number() OVER (PARTITION BY sku ORDER BY pair_orders DESC, other_sku))::INT AS pair_rank,
       pair_orders, pair_orders / orders AS confidence,
       pair_orders / orders * (SELECT count(DISTINCT order_id) FROM lines) / other_orders AS lift
FROM pairs
QUALIFY pair_rank <= 5
