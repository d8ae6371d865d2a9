WITH searches AS (
    SELECT DISTINCT search_id, search_text FROM app_searches
    UNION ALL
    SELECT DISTINCT hit_id, search_text FROM web_hits WHERE hit_type = 'search'
), sought AS (
    SELECT word AS a, count(*) AS search_count
    FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(search_text), '[\p{L}\p{N}]+'))) AS word FROM searches)
    GROUP BY word
), known AS (
    SELECT word AS b, count(*) AS holders
    FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}]+'))) AS word FROM products)
    GROUP BY word
), close AS (
    SELECT DISTINCT a, b, holders
    FROM (SELECT a, unnest(range(length(a) + 1)) AS n FROM sought)
    JOIN (SELECT b, holders, unnest(range(length(b) + 1)) AS m FROM known) ON a[:n] = b[:m]
    WHERE abs(length(a) - length(b)) <= 1
      AND b[n + 1:] IN (a[n + 2:], b[n + 1] || a[n + 1:], b[n + 1] || a[n + 2:], a[n + 2] || a[n + 1] || a[n + 3:])
)
SELECT a AS search_word, search_count, count(b) AS candidate_count, first(b ORDER BY holders DESC, b) AS fixed_word,
       coalesce(max(holders), 0) AS product_count
FROM sought
LEFT JOIN close USING (a)
WHERE a NOT IN (SELECT b FROM known)
GROUP BY a, search_count
