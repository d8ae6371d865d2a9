WITH accounts AS (
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete'
), standing AS (
    FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1 AND order_status <> 'cancelled'
), brands AS (
    SELECT account_id, brand, sum(qty) AS units
    FROM (SELECT account_id, unnest(basket, recursive := true) FROM standing)
    JOIN products USING (sku)
    WHERE qty > 0 AND brand IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, country, tier,
       (SELECT count(*) FROM standing WHERE account_id = a.account_id) AS order_count,
       (SELECT coalesce(sum(total_cents), 0)::BIGINT FROM standing WHERE account_id = a.account_id) AS spend_cents,
       (SELECT max(placed_at) FROM standing WHERE account_id = a.account_id) AS last_order_at,
       (SELECT first(brand ORDER BY units DESC, brand) FROM brands WHERE account_id = a.account_id) AS top_brand,
       (SELECT count(DISTINCT parcel_no) FROM parcel_scans JOIN standing USING (order_id)
        WHERE scan_type = 'failed' AND account_id = a.account_id) AS failed_parcels,
       (SELECT count(DISTINCT web_hits.received_at::DATE) FROM web_hits WHERE account_id = a.account_id) AS active_days,
       (SELECT max(web_hits.received_at) FROM web_hits WHERE account_id = a.account_id) AS last_seen,
       (SELECT count(*) FROM reviews WHERE account_id = a.account_id AND stars BETWEEN 1 AND 5) AS review_count,
       (SELECT avg(stars) FROM reviews WHERE account_id = a.account_id AND stars BETWEEN 1 AND 5) AS mean_stars
FROM accounts a
