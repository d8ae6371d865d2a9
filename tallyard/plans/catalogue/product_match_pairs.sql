WITH terms AS (
    SELECT sku, len(words) AS size, unnest(words) AS word
    FROM (SELECT sku, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS words FROM products)
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*)::INT AS shared_words,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM terms a
JOIN terms b ON a.word = b.word AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
