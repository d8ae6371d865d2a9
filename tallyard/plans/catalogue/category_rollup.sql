WITH RECURSIVE current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), revenue AS (
    SELECT sku, sum(qty * unit_cents) AS cents
    FROM (SELECT unnest(basket, recursive := true) FROM current_orders WHERE order_status <> 'cancelled')
    WHERE qty > 0 AND unit_cents >= 0
    GROUP BY sku
), rooted AS (
    SELECT category_id, category_id AS root_id, 0 AS depth FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT c.category_id, root_id, depth + 1 FROM rooted JOIN categories c ON c.parent_id = rooted.category_id
), subtrees AS (
    SELECT category_id, category_id AS member FROM categories
    UNION
    SELECT subtrees.category_id, c.category_id FROM subtrees JOIN categories c ON c.parent_id = member
)
SELECT subtrees.category_id, root_id, depth, count(sku) AS product_count,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM subtrees
LEFT JOIN rooted USING (category_id)
LEFT JOIN products ON products.category_id = member
LEFT JOIN revenue USING (sku)
GROUP BY ALL
