SELECT window_start, window_end, count(*) FILTER (NOT late) AS n_on_time,
       count(*) FILTER (late) AS n_late, avg(sentiment) FILTER (NOT late) AS avg_sentiment
FROM (
    SELECT sentiment, time_bucket(INTERVAL 2 SECONDS, ts) AS window_start,
           window_start + INTERVAL 2 SECONDS AS window_end,
           received_at > window_end + INTERVAL 10 SECONDS AS late
    FROM {tracked_rows}
)
GROUP BY ALL
