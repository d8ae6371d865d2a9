SELECT visitor_id, count(DISTINCT hit_id) AS hit_count,
       count(DISTINCT date_trunc('hour', received_at)) AS active_hours,
       max(hours) AS hours_of_day, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT *, count(DISTINCT hour(received_at))
                  OVER (PARTITION BY visitor_id, floor(epoch(received_at) / (28 * 86400))) AS hours
    FROM web_hits
    WHERE visitor_id IS NOT NULL
)
GROUP BY visitor_id
HAVING hours_of_day >= 20 AND count(account_id) = 0 AND count(*) FILTER (hit_type = 'purchase') = 0
