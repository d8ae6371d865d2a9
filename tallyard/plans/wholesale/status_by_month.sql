SELECT date_trunc('month', o_orderdate)::DATE AS order_month,
       count(*) FILTER (o_orderstatus = 'F') AS status_f,
       count(*) FILTER (o_orderstatus = 'O') AS status_o,
       count(*) FILTER (o_orderstatus = 'P') AS status_p,
       count(*) - status_f - status_o - status_p AS status_other
FROM orders
GROUP BY order_month
