WITH lags AS (
    SELECT ts, max(epoch_us(ts)) OVER (
               ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
           ) - epoch_us(ts) AS behind
    FROM {post_rows}
    WHERE ts IS NOT NULL
)
SELECT delay_seconds, count(*) AS n, count(*) FILTER (behind > delay_seconds * 1e6) AS n_late,
       count(DISTINCT time_bucket(INTERVAL 2 SECONDS, ts)) FILTER (behind > delay_seconds * 1e6)
           AS n_windows
FROM (SELECT *, unnest([2, 10, 60, 600, 3600, 86400]) AS delay_seconds FROM lags)
GROUP BY ALL
