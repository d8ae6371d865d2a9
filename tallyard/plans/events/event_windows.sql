WITH placed AS (
    SELECT 'tumbling' AS window_kind, date_trunc('hour', ts) AS window_start, * FROM events
    UNION ALL
    SELECT 'sliding', time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])), * FROM events
)
SELECT window_kind, window_start, event_type, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       sum(CASE WHEN isfinite(value) THEN value ELSE 0 END) AS total_value
FROM placed
WHERE ts IS NOT NULL
GROUP BY ALL
