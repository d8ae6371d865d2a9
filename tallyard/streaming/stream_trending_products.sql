WITH viewed AS (
    SELECT received_at::DATE AS view_date, category_id, sku, count(DISTINCT visitor_id) AS visitors
    FROM web_hits
    JOIN products USING (sku)
    WHERE hit_type = 'view' AND visitor_id IS NOT NULL
    GROUP BY ALL
)
SELECT view_date, category_id,
       (row_number() OVER (PARTITION BY view_date, category_id ORDER BY visitors DESC, sku))::INT AS board_rank,
       sku, visitors
FROM viewed
QUALIFY board_rank <= 3
