WITH lines AS (
    SELECT account_id, placed_at, unnest(basket).sku AS sku
    FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)
    WHERE order_status <> 'cancelled'
), rated AS (
    SELECT sku, stars,
           EXISTS (FROM lines WHERE account_id = r.account_id AND sku = r.sku AND placed_at <= posted_at) AS by_buyer
    FROM reviews r
    WHERE stars BETWEEN 1 AND 5
    QUALIFY account_id IS NULL
        OR row_number() OVER (PARTITION BY sku, account_id ORDER BY posted_at DESC, review_id DESC) = 1
)
SELECT sku, count(*) AS ratings, count(*) FILTER (by_buyer) AS buyer_ratings, avg(stars) AS mean_stars,
       (sum(stars) + 5 * (SELECT avg(stars) FROM rated)) / (count(*) + 5) AS score
FROM rated
GROUP BY sku
