SELECT term_id, utc_day, count(*) AS n, avg(sentiment) AS avg_sentiment,
       avg(covered::INT) AS covered_share, avg(sentiment) FILTER (covered) AS covered_sentiment
FROM (SELECT *, post_id IN (SELECT post_id FROM {explain_scores}) AS covered FROM {term_matches})
WHERE ts IS NOT NULL
GROUP BY ALL
