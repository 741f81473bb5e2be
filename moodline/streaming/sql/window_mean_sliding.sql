SELECT window_start, window_start + INTERVAL 4 SECONDS AS window_end, count(*) AS n,
       sum(score) AS total, avg(score) AS avg_sentiment
FROM (
    SELECT score,
           time_bucket(INTERVAL 2 SECONDS, ts) - unnest([0, 2]) * INTERVAL 1 SECOND AS window_start
    FROM {valid_scores}
    WHERE topic = 'sentiment'
)
GROUP BY ALL
