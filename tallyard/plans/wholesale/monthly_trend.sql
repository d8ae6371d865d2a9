WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(o_orderdate)), max(o_orderdate), INTERVAL 1 MONTH))::DATE
               AS order_month
    FROM orders
), months AS (
    SELECT order_month, count(o_orderkey) AS order_count,
           sum(CASE WHEN isfinite(o_totalprice) THEN o_totalprice ELSE 0 END) AS revenue
    FROM calendar
    LEFT JOIN orders ON date_trunc('month', o_orderdate) = order_month
    GROUP BY order_month
)
SELECT *, sum(revenue) OVER (ORDER BY order_month) AS running_revenue,
       avg(revenue) OVER (ORDER BY order_month ROWS 2 PRECEDING) AS trailing_mean,
       revenue - lag(revenue) OVER (ORDER BY order_month) AS revenue_change
FROM months
