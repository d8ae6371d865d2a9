WITH timely AS (
    SELECT DISTINCT * FROM web_hits WHERE abs(epoch_us(ts) - epoch_us(received_at)) <= 7200000000
)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, hit_type,
       count(*) AS hit_count
FROM timely
GROUP BY ALL
