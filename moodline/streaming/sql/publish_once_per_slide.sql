WITH arrived AS (
    SELECT score, max(ts) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS arrival
    FROM (SELECT DISTINCT * FROM {score_records} WHERE topic = 'sentiment')
)
SELECT window_start, window_start + INTERVAL 2 SECONDS AS window_end, count(*) AS n,
       avg(score) AS avg_sentiment
FROM (SELECT score, time_bucket(INTERVAL 2 SECONDS, arrival) AS window_start FROM arrived)
WHERE score IS NOT NULL
GROUP BY ALL
