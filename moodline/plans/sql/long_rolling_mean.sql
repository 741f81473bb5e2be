SELECT topic, time_bucket(INTERVAL 20 SECONDS, ts) + step * INTERVAL 20 SECONDS AS window_end,
       count(*) AS n, avg(score) AS avg_sentiment
FROM (SELECT *, unnest(range(1, 91)) AS step FROM {valid_scores})
GROUP BY ALL
