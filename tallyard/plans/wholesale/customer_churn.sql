WITH years AS (
    SELECT year(o_orderdate)::INT AS order_year, o_custkey, count(*) AS order_count
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(later.order_count, 0) AS next_year_orders, later.order_count IS NULL AS churned
FROM years this
LEFT JOIN years later ON later.o_custkey = this.o_custkey AND later.order_year = this.order_year + 1
WHERE this.order_year < (SELECT max(order_year) FROM years)
