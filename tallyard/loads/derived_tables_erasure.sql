WITH erased AS (
    SELECT account_id FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type = 'delete'
), lines AS (
    SELECT account_id, unnest(basket, recursive := true)
    FROM (FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
    WHERE order_status <> 'cancelled'
), versions AS (
    SELECT account_id
    FROM (FROM account_changes
          QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1)
    WINDOW account AS (PARTITION BY account_id ORDER BY changed_at)
    QUALIFY change_type <> 'delete' AND (lag(change_type, 1, 'delete') OVER account = 'delete'
        OR country IS DISTINCT FROM lag(country) OVER account OR tier IS DISTINCT FROM lag(tier) OVER account)
), stored AS (
    SELECT 'order_facts' AS table_name, false AS removed, account_id IN (FROM erased) AS masked
    FROM lines
    WHERE sku IS NOT NULL AND qty > 0 AND unit_cents >= 0
    UNION ALL
    SELECT 'account_history', account_id IN (FROM erased), false FROM versions
    UNION ALL
    SELECT CASE WHEN visitor_id <> '' AND ts BETWEEN received_at - INTERVAL 30 DAY AND received_at + INTERVAL 5 MINUTE
                 AND hit_type IN ('view', 'click', 'search', 'cart', 'purchase', 'error', 'ping')
                THEN 'clean_hits' ELSE 'quarantined_hits' END,
           CASE WHEN account_id IS NOT NULL THEN account_id IN (FROM erased)
                ELSE visitor_id IN (SELECT visitor_id FROM web_hits JOIN erased USING (account_id)) END,
           false
    FROM (SELECT DISTINCT * FROM web_hits)
)
SELECT name AS table_name, count(stored.table_name) AS rows_before, count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (masked) AS rows_masked, rows_before - rows_removed AS rows_after
FROM (VALUES ('order_facts'), ('account_history'), ('clean_hits'), ('quarantined_hits')) AS audited(name)
LEFT JOIN stored ON stored.table_name = name
GROUP BY name
