WITH searches AS (
    SELECT DISTINCT hit_id, visitor_id, ts,
           array_to_string(regexp_extract_all(lower(search_text), '[\p{L}\p{N}]+'), ' ') AS phrase
    FROM web_hits
    WHERE hit_type = 'search' AND visitor_id IS NOT NULL AND ts IS NOT NULL AND phrase <> ''
), credits AS (
    SELECT action.hit_type, searches.hit_id
    FROM web_hits action
    JOIN searches ON searches.visitor_id = action.visitor_id
        AND action.ts BETWEEN searches.ts AND searches.ts + INTERVAL 30 MINUTE
    QUALIFY row_number() OVER (PARTITION BY action.hit_id ORDER BY searches.ts DESC, searches.hit_id DESC) = 1
)
SELECT phrase, count(DISTINCT hit_id) AS searches, count(DISTINCT hit_id) FILTER (hit_type = 'click') AS led_to_click,
       count(DISTINCT hit_id) FILTER (hit_type = 'cart') AS led_to_cart,
       count(DISTINCT hit_id) FILTER (hit_type = 'purchase') AS led_to_purchase
FROM searches
LEFT JOIN credits USING (hit_id)
GROUP BY phrase
