SELECT session_id, count(ts) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(score) AS avg_sentiment
FROM viewer_sessions
LEFT JOIN (SELECT * FROM {valid_means} WHERE topic = 'average')
    ON epoch_us(connected_at) <= epoch_us(ts)
    AND (disconnected_at IS NULL OR epoch_us(ts) < epoch_us(disconnected_at))
GROUP BY ALL
