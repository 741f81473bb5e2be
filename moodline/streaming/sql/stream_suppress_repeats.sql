SELECT date_trunc('minute', ts) AS minute_start, count(*) FILTER (fresh) AS n_fresh,
       count(*) FILTER (NOT fresh) AS n_repeats, avg(sentiment) FILTER (fresh) AS avg_sentiment
FROM (
    SELECT *, coalesce(
               ts > lag(ts) OVER (PARTITION BY text ORDER BY ts, post_id) + INTERVAL 10 MINUTES,
               true
           ) AS fresh
    FROM (SELECT DISTINCT post_id, ts, text, sentiment FROM {tracked_rows})
)
GROUP BY ALL
