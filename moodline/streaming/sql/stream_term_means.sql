SELECT term_id, window_start, window_start + INTERVAL 2 SECONDS AS window_end, count(*) AS n,
       avg(sentiment) AS avg_sentiment
FROM (SELECT *, time_bucket(INTERVAL 2 SECONDS, ts) AS window_start FROM {scored_rows})
JOIN {term_posts} USING (post_id)
WHERE lang = 'en' AND ts IS NOT NULL
GROUP BY ALL
