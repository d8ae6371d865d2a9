SELECT date_trunc('month', l_shipdate)::DATE AS ship_month,
       sum(l_extendedprice * (1 - l_discount)) AS total_revenue,
       sum(CASE WHEN p_type = 'PROMO' THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS promo_revenue,
       promo_revenue / nullif(total_revenue, 0) AS promo_share
FROM lineitem
LEFT JOIN part ON l_partkey = p_partkey
WHERE l_shipdate IS NOT NULL AND isfinite(l_extendedprice * (1 - l_discount))
GROUP BY ship_month
