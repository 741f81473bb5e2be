WITH shared AS (
    SELECT term_id, tag, count(*) AS n_both, avg(m.sentiment) AS avg_sentiment,
           count(*) / (min(n_term) + min(n_tag) - count(*)) AS overlap
    FROM (SELECT *, count(*) OVER (PARTITION BY term_id) AS n_term FROM {term_matches}) m
    JOIN (SELECT *, count(*) OVER (PARTITION BY tag) AS n_tag FROM {tag_uses}) USING (post_id)
    WHERE tag <> regexp_replace(needle, '^#', '')
    GROUP BY ALL
)
SELECT term_id, row_number() OVER (PARTITION BY term_id ORDER BY overlap DESC, tag)::INT AS place,
       tag, n_both, overlap, avg_sentiment
FROM shared
WHERE n_both >= 2
QUALIFY place <= 10
