SELECT order_id, revision, placed_at, account_id, order_status, total_cents, ship_to.country AS country,
       coalesce(len(basket), 0)::INT AS line_count, min(received_at) OVER (PARTITION BY order_id) AS first_received_at
FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
