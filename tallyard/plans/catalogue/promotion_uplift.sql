WITH running AS (
    SELECT sku, greatest(starts_at, TIMESTAMP '2024-01-01') AS opens, least(ends_at, TIMESTAMP '2024-07-01') AS closes
    FROM promotions
    WHERE opens < closes
), promoted AS (
    -- Each promotion adds the time by which it outlasts all that began before it.
    SELECT sku, sum(greatest(epoch_us(closes) - epoch_us(greatest(opens, covered)), 0)) / 86400e6 AS promoted_days
    FROM (
        SELECT *, max(closes) OVER earlier AS covered
        FROM running
        WINDOW earlier AS (PARTITION BY sku ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    GROUP BY sku
), lines AS (
    SELECT placed_at, unnest(basket, recursive := true)
    FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
    WHERE order_status <> 'cancelled' AND placed_at >= '2024-01-01' AND placed_at < '2024-07-01'
), sales AS (
    SELECT sku, qty, EXISTS (FROM running WHERE sku = lines.sku AND opens <= placed_at AND placed_at < closes) AS during
    FROM lines
    WHERE qty > 0 AND unit_cents >= 0
)
SELECT sku, promoted_days, coalesce(sum(qty) FILTER (during), 0)::BIGINT AS promoted_units,
       182 - promoted_days AS other_days, coalesce(sum(qty) FILTER (NOT during), 0)::BIGINT AS other_units,
       promoted_units / promoted_days / (nullif(other_units, 0) / other_days) AS uplift
FROM promoted
LEFT JOIN sales USING (sku)
GROUP BY sku, promoted_days
