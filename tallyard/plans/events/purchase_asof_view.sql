SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchase_ts, v.event_id AS view_id, v.ts AS view_ts
FROM events p
LEFT JOIN LATERAL (
    SELECT event_id, ts FROM events
    WHERE event_type = 'view' AND user_id = p.user_id AND ts < p.ts
    ORDER BY ts DESC, event_id DESC
    LIMIT 1
) v ON true
WHERE p.event_type = 'purchase'
