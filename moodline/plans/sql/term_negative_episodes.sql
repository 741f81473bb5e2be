SELECT term_id, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       count(*)::INT AS n_hours, sum(n)::BIGINT AS n,
       sum(n * avg_sentiment) / sum(n) AS avg_sentiment
FROM (
    SELECT *, epoch(hour_start) / 3600
               - row_number() OVER (PARTITION BY term_id ORDER BY hour_start) AS episode
    FROM {term_series}
    WHERE total_compound < 0
)
GROUP BY term_id, episode
HAVING n_hours >= 2
