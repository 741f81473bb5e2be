SELECT topic, time_bucket(INTERVAL 2 SECONDS, ts) AS window_start, count(*) AS n,
       avg(score) AS avg_sentiment
FROM (SELECT DISTINCT * FROM {valid_scores})
GROUP BY ALL
