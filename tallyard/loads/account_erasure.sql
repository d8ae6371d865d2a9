WITH erased AS (
    SELECT account_id FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type = 'delete'
), cookies AS (
    SELECT visitor_id FROM web_hits WHERE account_id IN (FROM erased)
), verdicts AS (
    SELECT 'account_changes' AS table_name, account_id IN (FROM erased) AS removed,
           account_id NOT IN (FROM erased) AND referred_by IN (FROM erased) AS masked
    FROM account_changes
    UNION ALL
    SELECT 'reviews', account_id IN (FROM erased), false FROM reviews
    UNION ALL
    SELECT 'shop_orders', false, account_id IN (FROM erased) FROM shop_orders
    UNION ALL
    SELECT 'web_hits', account_id IN (FROM erased) OR (account_id IS NULL AND visitor_id IN (FROM cookies)), false
    FROM web_hits
)
SELECT names.table_name, count(verdicts.table_name) AS rows_before, count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (masked) AS rows_masked, rows_before - rows_removed AS rows_after
FROM (VALUES ('account_changes'), ('reviews'), ('shop_orders'), ('web_hits')) names(table_name)
LEFT JOIN verdicts ON verdicts.table_name = names.table_name
GROUP BY names.table_name
