WITH earlier AS (
    SELECT * FROM account_changes WHERE changed_at < '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete'
), later AS (
    SELECT * FROM account_changes WHERE changed_at < '2024-06-01'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete'
)
SELECT account_id, 'added' AS difference, []::VARCHAR[] AS changed_columns
FROM later ANTI JOIN earlier USING (account_id)
UNION ALL
SELECT account_id, 'removed', [] FROM earlier ANTI JOIN later USING (account_id)
UNION ALL
SELECT account_id, 'changed', list_filter([
           CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
           CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
           CASE WHEN a.full_name IS DISTINCT FROM b.full_name THEN 'full_name' END,
           CASE WHEN a.referred_by IS DISTINCT FROM b.referred_by THEN 'referred_by' END,
           CASE WHEN a.tier IS DISTINCT FROM b.tier THEN 'tier' END
       ], lambda name: name IS NOT NULL) AS differing
FROM earlier a
JOIN later b USING (account_id)
WHERE len(differing) > 0
