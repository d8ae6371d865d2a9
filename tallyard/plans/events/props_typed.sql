WITH parsed AS (
    SELECT *, CASE WHEN json_valid(props) THEN props::JSON END AS doc FROM events
), typed AS (
    SELECT *, CASE WHEN json_type(doc, '$.k') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.k' AS BIGINT) END AS k
    FROM parsed
)
SELECT event_id, event_type, k,
       CASE WHEN props IS NULL THEN 'missing'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(json_type(doc, '$.k'), 'NULL') = 'NULL' THEN 'no_k'
            WHEN k IS NULL THEN 'bad_k'
       END AS reject
FROM typed
