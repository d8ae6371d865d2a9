WITH revenue AS (
    SELECT o_orderkey, o_custkey, o_orderdate, o_orderpriority, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    WHERE c_mktsegment = 'BUILDING' AND isfinite(l_extendedprice * (1 - l_discount))
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(revenue, 4) DESC, o_orderkey))::INT AS revenue_rank, *
FROM revenue
QUALIFY revenue_rank <= 10
