SELECT o_orderkey, o_custkey, o_orderstatus, o_orderdate, o_totalprice
FROM orders
WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
