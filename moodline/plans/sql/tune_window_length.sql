WITH scores AS (
    SELECT topic, ts, score, window_seconds,
           time_bucket(to_seconds(window_seconds), ts) + to_seconds(window_seconds) AS window_end
    FROM {valid_scores}, (VALUES (2), (10), (60), (600), (3600)) AS lengths(window_seconds)
), means AS (
    SELECT topic, window_seconds, window_end AS ts, avg(score) AS shown FROM scores GROUP BY ALL
)
SELECT topic, window_seconds, count(DISTINCT window_end) AS n_windows, count(*) AS n,
       sqrt(avg(pow(score - coalesce(shown, 0.5), 2))) AS rmse
FROM scores ASOF LEFT JOIN means USING (topic, window_seconds, ts)
GROUP BY ALL
