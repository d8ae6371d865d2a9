WITH checks AS (
    SELECT 'line_key_repeated' AS rule_name, count(*) AS rows_checked,
           count(*) - count(DISTINCT (l_orderkey, l_linenumber)) AS violations
    FROM lineitem
    UNION ALL
    SELECT 'line_without_order', count(*), count(*) - count(o_orderkey)
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 'line_without_part', count(*), count(*) - count(p_partkey)
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
    UNION ALL
    SELECT 'line_without_supplier', count(*), count(*) - count(s_suppkey)
    FROM lineitem LEFT JOIN supplier ON l_suppkey = s_suppkey
    UNION ALL
    SELECT 'shipped_before_ordered', count(*), count(*) FILTER (l_shipdate < o_orderdate)
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 'order_without_customer', count(*), count(*) - count(c_custkey)
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
    UNION ALL
    SELECT 'order_without_line', count(*), count(*) FILTER (o_orderkey NOT IN (SELECT l_orderkey FROM lineitem))
    FROM orders
)
SELECT *, violations = 0 AS passed FROM checks
