SELECT topic, window_start, window_start + INTERVAL 2 SECONDS AS window_end,
       count(*) AS n, sum(score) AS total, avg(score) AS avg_sentiment
FROM (SELECT *, time_bucket(INTERVAL 2 SECONDS, ts) AS window_start FROM {valid_scores})
GROUP BY ALL
