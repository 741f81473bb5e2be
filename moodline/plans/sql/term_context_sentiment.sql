WITH wholes AS (SELECT DISTINCT post_id AS whole_id, text FROM posts WHERE lang = 'en'),
sentences AS MATERIALIZED (
    SELECT *, 'X' || regexp_replace(lower(text), '[^\pL\p{Nd}_]', 'X\0X', 'g') || 'X' AS fenced_text
    FROM {sentence_scores}
)
SELECT term_id, post_id,
       (count(*) FILTER (contains(fenced_text, fenced_needle)))::INT AS n_sentences,
       avg(s.sentiment) FILTER (contains(fenced_text, fenced_needle)) AS context_sentiment,
       m.sentiment AS post_sentiment
FROM {term_matches} m JOIN sentences s ON whole_id = post_id
GROUP BY ALL
