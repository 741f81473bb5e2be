SELECT topic, time_bucket(INTERVAL 2 SECONDS, ts) AS window_start, count(score) AS n,
       count(*) - count(score) AS n_rejected
FROM {score_records}
GROUP BY ALL
HAVING n > 0
