WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('hour', min(received_at)), max(received_at), INTERVAL 1 HOUR))
               AS hour_start
    FROM web_hits
), hourly AS (
    SELECT hour_start, count(DISTINCT hit_id) AS hit_count,
           count(DISTINCT hit_id) FILTER (hit_type = 'error') AS error_count
    FROM calendar
    LEFT JOIN web_hits ON date_trunc('hour', received_at) = hour_start
    GROUP BY hour_start
), compared AS (
    SELECT *, CASE WHEN count(*) OVER week_before = 168 THEN avg(error_count) OVER week_before END AS baseline_mean,
           CASE WHEN count(*) OVER week_before = 168 THEN stddev_samp(error_count) OVER week_before END AS baseline_sd
    FROM hourly
    WINDOW week_before AS (ORDER BY hour_start ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(error_count >= 3 AND error_count > baseline_mean + 4 * baseline_sd, false) AS is_spike
FROM compared
