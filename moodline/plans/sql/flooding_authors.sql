SELECT author_id, max(rate) AS peak_rate, first(ts ORDER BY rate DESC, ts) AS peak_ts,
       count(*) AS n, count(DISTINCT text) AS n_texts, avg(sentiment) AS avg_sentiment
FROM (
    SELECT *, count(*) OVER (
               PARTITION BY author_id ORDER BY epoch_us(ts)
               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
           ) AS rate
    FROM {english_posts}
    WHERE ts IS NOT NULL AND author_id IS NOT NULL
)
GROUP BY author_id
HAVING peak_rate >= 3
