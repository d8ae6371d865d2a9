WITH firsts AS (
    SELECT * FROM parcel_scans
    QUALIFY row_number() OVER (PARTITION BY parcel_no, scan_type ORDER BY scanned_at, scan_id) = 1
), trips AS (
    SELECT p.carrier, p.order_id, p.scanned_at AS started_at, d.scanned_at AS ended_at
    FROM (FROM firsts WHERE scan_type = 'pickup') p
    LEFT JOIN (FROM firsts WHERE scan_type = 'delivered') d USING (parcel_no)
), current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), timed AS (
    SELECT carrier, ship_to.country AS country, (epoch_us(ended_at) - epoch_us(started_at)) // 60000000 AS taken
    FROM trips
    LEFT JOIN current_orders USING (order_id)
    WHERE ended_at IS NULL OR ended_at >= started_at
)
SELECT carrier, country, count(*) AS parcel_count, count(taken) AS delivered_count,
       list_sort(list(taken))[ceil(0.5 * count(taken))::BIGINT] AS p50_minutes,
       list_sort(list(taken))[ceil(0.95 * count(taken))::BIGINT] AS p95_minutes,
       avg((taken <= 4320)::INT) AS on_time_share
FROM timed
GROUP BY ALL
