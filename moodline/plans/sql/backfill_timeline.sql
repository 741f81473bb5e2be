SELECT time_bucket(INTERVAL 2 SECONDS, ts) + INTERVAL 2 SECONDS AS ts, ts::DATE AS utc_day,
       count(*) AS n, avg(sentiment) AS sentiment
FROM {tracked_rows}
GROUP BY ALL
