WITH documents AS (
    SELECT received_at, CASE WHEN json_valid(props) THEN props::JSON END AS doc FROM web_hits
)
SELECT entry.key AS member,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type)
       END AS json_type,
       count(*) AS row_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (FROM documents WHERE json_type(doc) = 'OBJECT'), json_each(doc) entry
GROUP BY ALL
