WITH RECURSIVE live AS (
    SELECT account_id, referred_by FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete'
), chains AS (
    SELECT account_id, [account_id] AS chain
    FROM live
    WHERE referred_by IS NULL OR referred_by NOT IN (SELECT account_id FROM live)
    UNION ALL
    SELECT live.account_id, list_append(chain, live.account_id)
    FROM chains
    JOIN live ON live.referred_by = chains.account_id
), passing AS (
    SELECT account_id, count(*) - 1 AS descendants
    FROM (SELECT unnest(chain) AS account_id FROM chains)
    GROUP BY account_id
)
SELECT account_id, chain[1] AS root_id, (len(chain) - 1)::INT AS depth, descendants
FROM live
LEFT JOIN chains USING (account_id)
LEFT JOIN passing USING (account_id)
