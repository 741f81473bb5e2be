-- Each term's hours with a post.
SELECT term_id, hour_start, count(*) AS n, avg(sentiment) AS avg_sentiment,
       sum(compound::DECIMAL(5, 4)) AS total_compound
FROM {term_matches}
WHERE ts IS NOT NULL
GROUP BY ALL
