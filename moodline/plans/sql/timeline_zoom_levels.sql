SELECT topic, zoom, date_trunc(zoom, window_start) AS bucket_start, sum(n)::BIGINT AS n,
       sum(total) / sum(n) AS avg_sentiment, count(*) AS n_windows,
       min(avg_sentiment) AS low, max(avg_sentiment) AS high
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS zoom FROM {window_mean_tumbling})
GROUP BY ALL
