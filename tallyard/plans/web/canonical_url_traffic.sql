WITH viewed AS (
    SELECT DISTINCT hit_id, visitor_id, url, split_part(split_part(lower(url), '?', 1), '#', 1) AS cut
    FROM web_hits
    WHERE hit_type = 'view'
)
SELECT CASE WHEN starts_with(cut, 'http://') OR starts_with(cut, 'https://') THEN
           nullif(rtrim(regexp_replace(regexp_replace(cut, '^https?://', ''), '^(www|m)\.', ''), '/'), '')
       END AS canonical_url,
       count(*) AS views, count(DISTINCT visitor_id) AS visitors, count(DISTINCT url) AS spellings
FROM viewed
GROUP BY canonical_url
