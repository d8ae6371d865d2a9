WITH counts AS (
    SELECT doc_id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS doc_count
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM documents)
    GROUP BY doc_id, term
), scored AS (
    SELECT *, term_count * ln((SELECT count(DISTINCT doc_id) FROM counts) / doc_count) AS score FROM counts
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, term))::INT AS term_rank,
       term, term_count, doc_count, score
FROM scored
QUALIFY term_rank <= 5
