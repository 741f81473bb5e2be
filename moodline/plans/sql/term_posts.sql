-- Each term with each post, in any language, that mentions it. A capital X, which lower-cased
-- text cannot hold, fences both ends and every character that is no word character. A term then
-- occurs whole exactly where its fenced form occurs.
SELECT term_id, post_id, needle, fenced_needle
FROM (
    SELECT term_id, lower(term) AS needle,
           'X' || regexp_replace(needle, '[^\pL\p{Nd}_]', 'X\0X', 'g') || 'X' AS fenced_needle
    FROM tracked_terms
    WHERE term <> ''
)
JOIN (
    SELECT DISTINCT post_id,
           'X' || regexp_replace(lower(text), '[^\pL\p{Nd}_]', 'X\0X', 'g') || 'X' AS fenced_text
    FROM posts
) ON contains(fenced_text, fenced_needle)
