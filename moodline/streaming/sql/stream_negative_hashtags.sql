WITH uses AS (
    SELECT ts, compound, sentiment, unnest(tags) AS tag
    FROM {scored_rows}
    WHERE lang = 'en' AND ts IS NOT NULL
), standings AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, ts) + step * INTERVAL 15 MINUTES AS window_end, tag,
           count(*) AS n, count(*) FILTER (compound <= -0.05) AS n_negative,
           avg(sentiment) AS avg_sentiment
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM uses)
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY n_negative DESC, tag)::INT AS place,
       tag, n, n_negative, avg_sentiment
FROM standings
WHERE n_negative > 0
QUALIFY place <= 5
