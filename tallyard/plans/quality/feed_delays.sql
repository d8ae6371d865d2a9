WITH deliveries(feed, id, happened, received_at) AS (
    SELECT 'web_hits', hit_id, ts, received_at FROM web_hits
    UNION ALL SELECT 'account_changes', change_id, changed_at, received_at FROM account_changes
    UNION ALL SELECT 'parcel_scans', scan_id, scanned_at, received_at FROM parcel_scans
)
SELECT feed, received_at::DATE AS received_date, count(DISTINCT id) AS distinct_rows,
       count(*) - count(DISTINCT id) AS repeats, count(DISTINCT id) FILTER (delay IS NULL) AS undated,
       count(DISTINCT id) FILTER (delay < 0) AS ahead, count(DISTINCT id) FILTER (delay > 1) AS over_an_hour_late,
       count(DISTINCT id) FILTER (delay > 24) AS over_a_day_late,
       count(DISTINCT id) FILTER (delay > 30 * 24) AS over_30_days_late
FROM (SELECT *, (epoch_us(received_at) - epoch_us(happened)) / 3600e6 AS delay FROM deliveries)
GROUP BY feed, received_date
