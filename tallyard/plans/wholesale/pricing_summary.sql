WITH lines AS (
    SELECT l_returnflag, l_linestatus,
           CASE WHEN isfinite(l_quantity) THEN l_quantity END AS quantity,
           CASE WHEN isfinite(l_extendedprice) THEN l_extendedprice END AS price,
           CASE WHEN isfinite(l_discount) THEN l_discount END AS discount,
           CASE WHEN isfinite(l_tax) THEN l_tax END AS tax
    FROM lineitem
)
SELECT l_returnflag, l_linestatus, count(*) AS line_count, sum(quantity) AS sum_qty, sum(price) AS sum_base_price,
       sum(price * (1 - discount)) AS sum_disc_price, sum(price * (1 - discount) * (1 + tax)) AS sum_charge,
       avg(quantity) AS avg_qty, avg(price) AS avg_price, avg(discount) AS avg_discount
FROM lines
GROUP BY ALL
