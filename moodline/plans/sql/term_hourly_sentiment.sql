SELECT term_id, hour_start, count(*) AS n, avg(sentiment) AS avg_sentiment,
       count(*) FILTER (compound >= 0.05) AS n_positive,
       count(*) FILTER (abs(compound) < 0.05) AS n_neutral,
       count(*) FILTER (compound <= -0.05) AS n_negative,
       count(*) / min(n_posts) AS share_of_voice
FROM (
    SELECT *, count(DISTINCT post_id) OVER (PARTITION BY hour_start) AS n_posts
    FROM {term_matches}
    WHERE ts IS NOT NULL
)
GROUP BY ALL
