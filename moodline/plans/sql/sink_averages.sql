SELECT window_start, window_end, 'average' AS topic, 'average' AS msg_key, n, avg_sentiment
FROM {window_mean_tumbling} AS means
WHERE means.topic = 'sentiment'
