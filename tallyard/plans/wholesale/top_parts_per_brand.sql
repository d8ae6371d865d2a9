WITH revenue AS (
    SELECT p_brand, p_partkey, p_name, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem
    JOIN part ON l_partkey = p_partkey
    WHERE isfinite(l_extendedprice * (1 - l_discount))
    GROUP BY ALL
)
SELECT p_brand,
       (row_number() OVER (PARTITION BY p_brand ORDER BY round(revenue, 4) DESC, p_partkey))::INT AS brand_rank,
       p_partkey, p_name, revenue
FROM revenue
QUALIFY brand_rank <= 3
