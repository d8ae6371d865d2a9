WITH parcels AS (
    SELECT first(carrier ORDER BY scanned_at, scan_id) AS carrier,
           string_agg(scan_type, '>' ORDER BY scanned_at, scan_id) AS variant,
           (epoch_us(max(scanned_at)) - epoch_us(min(scanned_at))) / 3600e6 AS taken
    FROM (SELECT DISTINCT * FROM parcel_scans)
    GROUP BY parcel_no
)
SELECT carrier, variant, count(*) AS parcel_count,
       count(*) / sum(count(*)) OVER (PARTITION BY carrier) AS carrier_share,
       avg(taken) AS mean_hours
FROM parcels
GROUP BY carrier, variant
