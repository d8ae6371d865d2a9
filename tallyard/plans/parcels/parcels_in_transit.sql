-- Counts the parcels under way at every pickup and every midnight; a peak can lie nowhere else.
WITH firsts AS (
    SELECT * FROM parcel_scans
    QUALIFY row_number() OVER (PARTITION BY parcel_no, scan_type ORDER BY scanned_at, scan_id) = 1
), trips AS (
    SELECT p.carrier, p.order_id, p.scanned_at AS started_at, d.scanned_at AS ended_at
    FROM (FROM firsts WHERE scan_type = 'pickup') p
    LEFT JOIN (FROM firsts WHERE scan_type = 'delivered') d USING (parcel_no)
), spans AS (
    SELECT carrier, started_at, least(ended_at, started_at + INTERVAL 30 DAY) AS ended_at
    FROM trips
    WHERE ended_at IS NULL OR ended_at > started_at
), instants AS (
    SELECT carrier, started_at AS instant FROM spans
    UNION
    SELECT carrier, unnest(generate_series(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) FROM spans
), counted AS (
    SELECT i.carrier, instant, count(*) AS parcels
    FROM instants i
    JOIN spans s ON s.carrier = i.carrier AND started_at <= instant AND instant < ended_at
    GROUP BY ALL
)
SELECT carrier, instant::DATE AS transit_date,
       coalesce(max(parcels) FILTER (instant = instant::DATE), 0) AS opening_parcels, max(parcels) AS peak_parcels
FROM counted
GROUP BY ALL
