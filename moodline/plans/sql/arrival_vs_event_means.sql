WITH used AS {tracked_rows},
created AS (
    SELECT date_trunc('minute', ts) AS minute_start, count(*) AS n, avg(sentiment) AS mean,
           count(*) FILTER (date_trunc('minute', ts) = date_trunc('minute', received_at)) AS n_both
    FROM used
    GROUP BY ALL
), arrived AS (
    SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS n, avg(sentiment) AS mean
    FROM used
    GROUP BY ALL
)
SELECT minute_start, coalesce(created.n, 0) AS n_created, created.mean AS created_sentiment,
       coalesce(arrived.n, 0) AS n_arrived, arrived.mean AS arrived_sentiment,
       coalesce(n_both, 0) AS n_both
FROM created FULL JOIN arrived USING (minute_start)
