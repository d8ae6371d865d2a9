WITH current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), parcels AS (
    SELECT parcel_no, first(order_id ORDER BY scanned_at, scan_id) FILTER (order_id IS NOT NULL) AS order_id,
           min(scanned_at) FILTER (scan_type = 'pickup') AS started_at,
           min(scanned_at) FILTER (scan_type = 'delivered') AS ended_at
    FROM parcel_scans
    GROUP BY parcel_no
)
SELECT order_id, order_status, placed_at, count(parcel_no) AS parcel_count, min(started_at) AS picked_up_at,
       CASE WHEN bool_and(ended_at IS NOT NULL) THEN max(ended_at) END AS delivered_at,
       (epoch_us(picked_up_at) - epoch_us(placed_at)) / 3600e6 AS hours_to_pickup,
       (epoch_us(delivered_at) - epoch_us(placed_at)) / 3600e6 AS hours_to_delivery,
       coalesce(picked_up_at < placed_at OR delivered_at < placed_at OR delivered_at < picked_up_at, false)
           AS clock_fault
FROM current_orders
LEFT JOIN parcels USING (order_id)
WHERE order_status <> 'cancelled'
GROUP BY order_id, order_status, placed_at
