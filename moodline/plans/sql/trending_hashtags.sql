WITH hourly AS (
    SELECT tag, date_trunc('hour', ts) AS hour_start, count(*) AS n, avg(sentiment) AS avg_sentiment
    FROM {tag_uses}
    WHERE ts IS NOT NULL
    GROUP BY ALL
), grown AS (
    SELECT *, coalesce(sum(n) OVER (
               PARTITION BY tag ORDER BY hour_start
               RANGE BETWEEN INTERVAL 6 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
           ), 0)::BIGINT AS prior_n, n / (prior_n + 1) AS growth
    FROM hourly
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY growth DESC, n DESC, tag)::INT AS place,
       tag, n, prior_n, growth, avg_sentiment
FROM grown
WHERE n >= 3
QUALIFY place <= 10
