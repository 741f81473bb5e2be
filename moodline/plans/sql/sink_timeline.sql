SELECT window_end AS ts, window_start::DATE AS utc_day, n, avg_sentiment AS sentiment
FROM {window_mean_tumbling}
WHERE topic = 'sentiment'
