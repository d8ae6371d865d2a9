WITH timely AS (
    SELECT DISTINCT * FROM web_hits WHERE abs(epoch_us(ts) - epoch_us(received_at)) <= 7200000000
), flagged AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM timely
    WHERE visitor_id IS NOT NULL
)
SELECT visitor_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hit_count,
       count(*) FILTER (hit_type = 'purchase') > 0 AS purchased
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY visitor_id ORDER BY ts) AS session_no FROM flagged)
GROUP BY visitor_id, session_no
