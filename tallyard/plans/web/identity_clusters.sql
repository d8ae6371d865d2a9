WITH RECURSIVE links AS (
    SELECT DISTINCT visitor_id, account_id FROM web_hits WHERE visitor_id IS NOT NULL AND account_id IS NOT NULL
), reached(account_id, origin) AS (
    SELECT account_id, account_id FROM links
    UNION
    SELECT onward.account_id, origin
    FROM reached
    JOIN links USING (account_id)
    JOIN links onward ON onward.visitor_id = links.visitor_id AND onward.account_id > origin
), members AS (
    SELECT visitor_id, account_id, min(origin) AS identity_id FROM links JOIN reached USING (account_id) GROUP BY ALL
), sizes AS (
    SELECT identity_id, count(DISTINCT visitor_id) AS visitor_count, count(DISTINCT account_id) AS account_count
    FROM members
    GROUP BY identity_id
)
SELECT DISTINCT visitor_id, identity_id, visitor_count, account_count FROM members JOIN sizes USING (identity_id)
