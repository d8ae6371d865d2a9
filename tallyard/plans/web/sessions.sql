WITH hits AS (
    SELECT *,
           coalesce(ts > lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, hit_id) + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM web_hits WHERE visitor_id IS NOT NULL AND ts IS NOT NULL)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY visitor_id ORDER BY ts, hit_id) AS session_no FROM hits
), current_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), spend AS (
    SELECT visitor_id, session_no, sum(total_cents) AS cents
    FROM (SELECT DISTINCT visitor_id, session_no, order_id FROM numbered WHERE hit_type = 'purchase')
    JOIN current_orders USING (order_id)
    GROUP BY ALL
)
SELECT visitor_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hit_count,
       first(url ORDER BY ts, hit_id) AS entry_url, last(url ORDER BY ts, hit_id) AS exit_url,
       coalesce(any_value(cents), 0)::BIGINT AS order_cents
FROM numbered
LEFT JOIN spend USING (visitor_id, session_no)
GROUP BY visitor_id, session_no
