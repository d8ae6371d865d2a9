-- From every view, take each next step as early as possible.
WITH viewed AS (
    SELECT DISTINCT visitor_id, ts AS started FROM web_hits
    WHERE hit_type = 'view' AND visitor_id IS NOT NULL AND ts IS NOT NULL
), clicked AS (
    SELECT c.visitor_id, started, h.ts AS reached FROM viewed c
    ASOF JOIN (FROM web_hits WHERE hit_type = 'click') h ON h.visitor_id = c.visitor_id AND c.started < h.ts
), carted AS (
    SELECT c.visitor_id, started, h.ts AS reached FROM clicked c
    ASOF JOIN (FROM web_hits WHERE hit_type = 'cart') h ON h.visitor_id = c.visitor_id AND c.reached < h.ts
), purchased AS (
    SELECT c.visitor_id, started, h.ts AS reached FROM carted c
    ASOF JOIN (FROM web_hits WHERE hit_type = 'purchase') h ON h.visitor_id = c.visitor_id AND c.reached < h.ts
), steps AS (
    SELECT 1 AS step_no, 'view' AS step_name, count(DISTINCT visitor_id) AS visitors FROM viewed
    UNION ALL
    SELECT 2, 'click', count(DISTINCT visitor_id) FROM clicked WHERE reached <= started + INTERVAL 24 HOUR
    UNION ALL
    SELECT 3, 'cart', count(DISTINCT visitor_id) FROM carted WHERE reached <= started + INTERVAL 24 HOUR
    UNION ALL
    SELECT 4, 'purchase', count(DISTINCT visitor_id) FROM purchased WHERE reached <= started + INTERVAL 24 HOUR
)
SELECT *, visitors / nullif(lag(visitors) OVER (ORDER BY step_no), 0) AS step_rate FROM steps
