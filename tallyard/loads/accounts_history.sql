WITH effective AS (
    SELECT *, change_type <> 'delete' AS present
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM effective
    WINDOW account AS (PARTITION BY account_id ORDER BY changed_at)
    QUALIFY NOT present OR NOT lag(present, 1, false) OVER account
        OR country IS DISTINCT FROM lag(country) OVER account OR tier IS DISTINCT FROM lag(tier) OVER account
)
SELECT account_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to,
       country, tier, valid_to IS NULL AS is_current
FROM turns
QUALIFY present
