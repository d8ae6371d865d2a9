WITH phrases AS (
    SELECT array_to_string(regexp_extract_all(lower(search_text), '[\p{L}\p{N}]+'), ' ') AS phrase
    FROM web_hits
    WHERE hit_type = 'search' AND phrase <> ''
    GROUP BY phrase
    ORDER BY count(DISTINCT hit_id) DESC, phrase
    LIMIT 100
), titles AS (
    SELECT sku, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS words FROM products WHERE len(words) > 0
), postings AS (
    SELECT sku, size, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT sku, len(words) AS size, unnest(words) AS word FROM titles)
    GROUP BY sku, size, word
), scores AS (
    SELECT phrase, sku, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / a))) AS score
    FROM (SELECT DISTINCT phrase, unnest(string_split(phrase, ' ')) AS word FROM phrases)
    JOIN postings USING (word), (SELECT count(*) AS n, avg(len(words)) AS a FROM titles)
    GROUP BY ALL
)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, sku))::INT AS result_rank,
       sku, score
FROM scores
QUALIFY result_rank <= 10
