WITH weighed AS (
    SELECT *, CASE WHEN followers > 0 THEN followers END AS reach,
           CASE WHEN author_id IS NOT NULL
                THEN 1 / count(*) OVER (PARTITION BY term_id, utc_day, author_id) END AS vote
    FROM {term_matches}
    WHERE ts IS NOT NULL
)
SELECT term_id, utc_day, count(*) AS n, avg(sentiment) AS avg_sentiment,
       count(DISTINCT author_id) AS n_authors,
       sum(vote * sentiment) / sum(vote) AS author_sentiment,
       sum(reach * sentiment) / sum(reach) AS reach_sentiment,
       avg(sentiment) FILTER (repost_of IS NULL) AS original_sentiment
FROM weighed
GROUP BY term_id, utc_day
