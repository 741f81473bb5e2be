SELECT time_bucket(INTERVAL 2 SECONDS, ts) AS window_start, count(*) AS n,
       avg(sentiment) AS avg_sentiment, count(DISTINCT received_at::DATE)::INT AS n_loads,
       max(received_at::DATE) AS last_load
FROM {tracked_rows}
GROUP BY ALL
