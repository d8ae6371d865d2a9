WITH arrivals AS (
    SELECT order_id, received_at AS arrived_at, account_id
    FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, revision) = 1
), known AS (
    SELECT a.order_id, r.order_status, r.total_cents
    FROM arrivals a
    JOIN (SELECT DISTINCT * FROM shop_orders) r ON r.account_id = a.account_id AND r.received_at < a.arrived_at
    WHERE NOT EXISTS (
        FROM shop_orders higher
        WHERE higher.order_id = r.order_id AND higher.revision > r.revision AND higher.received_at < a.arrived_at
    )
)
SELECT order_id, arrived_at, account_id, count(order_status) AS prior_orders,
       count(*) FILTER (order_status = 'cancelled') AS prior_cancelled,
       count(*) FILTER (order_status = 'returned') AS prior_returned,
       coalesce(sum(total_cents) FILTER (order_status NOT IN ('cancelled', 'returned')), 0)::BIGINT AS prior_cents,
       (SELECT CASE WHEN change_type <> 'delete' THEN c.tier END
        FROM account_changes c
        WHERE c.account_id = a.account_id AND c.received_at < a.arrived_at
        ORDER BY changed_at DESC, change_id DESC
        LIMIT 1) AS tier,
       (SELECT count(DISTINCT visitor_id)
        FROM web_hits h
        WHERE h.account_id = a.account_id AND h.received_at < a.arrived_at
          AND h.received_at >= a.arrived_at - INTERVAL 168 HOUR) AS visitors_7d
FROM arrivals a
LEFT JOIN known USING (order_id)
GROUP BY order_id, arrived_at, account_id
