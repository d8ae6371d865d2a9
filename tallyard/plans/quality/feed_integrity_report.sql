WITH rules(rule_name, rows_checked, violations) AS (
    SELECT 'hit_of_unknown_product', count(*), count(*) FILTER (sku NOT IN (SELECT sku FROM products))
    FROM web_hits WHERE sku IS NOT NULL
    UNION ALL
    SELECT 'hit_of_unknown_order', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders))
    FROM web_hits WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'line_of_unknown_product', count(*), count(*) FILTER (sku NOT IN (SELECT sku FROM products))
    FROM (SELECT unnest(basket).sku AS sku FROM shop_orders) WHERE sku IS NOT NULL
    UNION ALL
    SELECT 'order_of_unknown_account', count(*),
           count(*) FILTER (account_id NOT IN (SELECT account_id FROM account_changes))
    FROM shop_orders WHERE account_id IS NOT NULL
    UNION ALL
    SELECT 'referral_by_unknown_account', count(*),
           count(*) FILTER (referred_by NOT IN (SELECT account_id FROM account_changes))
    FROM account_changes WHERE referred_by IS NOT NULL
    UNION ALL
    SELECT 'scan_of_unknown_order', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders))
    FROM parcel_scans WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'move_of_unknown_product', count(*), count(*) FILTER (sku NOT IN (SELECT sku FROM products))
    FROM stock_moves
    UNION ALL
    SELECT 'product_of_unknown_category', count(*),
           count(*) FILTER (category_id NOT IN (SELECT category_id FROM categories))
    FROM products WHERE category_id IS NOT NULL
    UNION ALL
    SELECT 'order_lost_revision', count(*), count(*) FILTER (seen < highest)
    FROM (SELECT count(DISTINCT revision) AS seen, max(revision) AS highest FROM shop_orders GROUP BY order_id)
    UNION ALL
    SELECT 'account_lost_insert', count(DISTINCT account_id),
           count(DISTINCT account_id) - count(DISTINCT account_id) FILTER (change_type = 'insert')
    FROM account_changes
)
SELECT *, violations = 0 AS passed FROM rules
