SELECT (grouping(r_name) + grouping(n_name) + grouping(c_mktsegment))::INT AS rollup_level,
       r_name, n_name, c_mktsegment, count(*) AS line_count, count(DISTINCT l_orderkey) AS order_count,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE isfinite(l_extendedprice * (1 - l_discount))
GROUP BY ROLLUP (r_name, n_name, c_mktsegment)
HAVING count(*) > 0
