WITH stays AS (
    SELECT carrier, site, (epoch_us(lead(scanned_at) OVER parcel) - epoch_us(scanned_at)) // 60000000 AS minutes
    FROM (SELECT DISTINCT * FROM parcel_scans)
    WINDOW parcel AS (PARTITION BY parcel_no ORDER BY scanned_at, scan_id)
    QUALIFY scan_type = 'hub' AND minutes IS NOT NULL
)
SELECT carrier, site, count(*) AS stays, list_sort(list(minutes))[(50 * count(*) + 99) // 100] AS p50_minutes,
       list_sort(list(minutes))[(95 * count(*) + 99) // 100] AS p95_minutes
FROM stays
GROUP BY carrier, site
