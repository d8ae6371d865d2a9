WITH hits AS (
    SELECT visitor_id, hit_type, CASE WHEN json_type(doc, '$.variant') = 'VARCHAR' THEN doc ->> '$.variant' END AS shown
    FROM (SELECT *, CASE WHEN json_valid(props) THEN props::JSON END AS doc FROM web_hits)
    WHERE visitor_id IS NOT NULL
), entered AS (
    SELECT any_value(shown) AS variant, count(*) FILTER (hit_type = 'purchase') > 0 AS bought
    FROM hits
    GROUP BY visitor_id
    HAVING count(DISTINCT shown) = 1
), arms AS (
    SELECT variant, count(*) AS visitors, count(*) FILTER (bought) AS converted, converted / visitors AS conversion_rate
    FROM entered
    GROUP BY variant
), compared AS (
    SELECT arm.*, arm.conversion_rate - control.conversion_rate AS uplift,
           (arm.converted + control.converted) / (arm.visitors + control.visitors) AS pooled,
           1 / arm.visitors + 1 / control.visitors AS smallness
    FROM arms arm
    LEFT JOIN arms control ON control.variant = 'a' AND arm.variant <> 'a'
)
SELECT variant, visitors, converted, conversion_rate,
       uplift / nullif(sqrt(pooled * (1 - pooled) * smallness), 0) AS z_score
FROM compared
