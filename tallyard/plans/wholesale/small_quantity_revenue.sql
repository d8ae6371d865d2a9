WITH small AS (
    SELECT p_brand, p_partkey, l_extendedprice * (1 - l_discount) AS revenue
    FROM lineitem
    JOIN part ON l_partkey = p_partkey
    WHERE isfinite(l_quantity)
    QUALIFY 5 * l_quantity < avg(l_quantity) OVER (PARTITION BY p_partkey)
)
SELECT p_brand, count(*) AS small_lines, count(DISTINCT p_partkey) AS part_count,
       sum(CASE WHEN isfinite(revenue) THEN revenue ELSE 0 END) AS revenue
FROM small
GROUP BY p_brand
