WITH scans AS (
    SELECT *, lead(scanned_at) OVER parcel AS resumed_at,
           count(*) FILTER (scan_type = 'delivered') OVER parcel AS deliveries
    FROM (SELECT DISTINCT * FROM parcel_scans)
    WINDOW parcel AS (PARTITION BY parcel_no ORDER BY scanned_at, scan_id)
)
SELECT scan_id, parcel_no, carrier, site, scanned_at AS stalled_since, resumed_at
FROM scans
WHERE deliveries = 0
  AND coalesce(resumed_at, (SELECT max(received_at) FROM parcel_scans)) > scanned_at + INTERVAL 72 HOUR
