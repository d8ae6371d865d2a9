WITH RECURSIVE current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), lines AS (
    SELECT DISTINCT order_id, sku
    FROM (SELECT order_id, unnest(basket, recursive := true) FROM current_orders WHERE order_status <> 'cancelled')
    WHERE sku IS NOT NULL
), totals AS (
    SELECT count(DISTINCT order_id) AS orders, greatest(3, ceil(orders / 10000)) AS threshold FROM lines
), occurrences AS (
    SELECT order_id, [sku] AS skus
    FROM lines, totals
    QUALIFY count(*) OVER (PARTITION BY sku) >= threshold
    UNION ALL
    SELECT lines.order_id, list_append(skus, sku)
    FROM occurrences JOIN lines ON lines.order_id = occurrences.order_id AND sku > skus[-1], totals
    WHERE len(skus) < 4
    QUALIFY count(*) OVER (PARTITION BY skus, sku) >= threshold
)
SELECT array_to_string(skus, ',') AS itemset, len(skus)::INT AS set_size, count(*) AS order_count,
       count(*) / (SELECT orders FROM totals) AS support
FROM occurrences
GROUP BY skus
