WITH current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), debts AS (
    SELECT payment_ref, count(*) AS orders,
           sum(total_cents) FILTER (order_status NOT IN ('cancelled', 'returned')) AS due
    FROM current_orders
    WHERE payment_ref IS NOT NULL
    GROUP BY payment_ref
), payments AS (
    SELECT split_part(raw_line, ',', 1) AS payment_ref, count(*) AS lines,
           sum(split_part(raw_line, ',', 2)::DECIMAL(14, 2) * 100) AS paid
    FROM (SELECT DISTINCT * FROM settlement_lines)
    WHERE regexp_matches(raw_line, '^[^,"]+,-?[0-9]{1,9}\.[0-9]{2},')
    GROUP BY payment_ref
)
SELECT payment_ref, coalesce(orders, 0) AS order_count, coalesce(lines, 0) AS payment_count,
       coalesce(due, 0)::BIGINT AS due_cents, coalesce(paid, 0)::BIGINT AS paid_cents,
       CASE WHEN order_count = 0 THEN 'no_order'
            WHEN paid_cents = due_cents THEN 'settled'
            WHEN payment_count = 0 THEN 'unpaid'
            WHEN paid_cents < due_cents THEN 'underpaid'
            ELSE 'overpaid'
       END AS outcome
FROM debts
FULL JOIN payments USING (payment_ref)
