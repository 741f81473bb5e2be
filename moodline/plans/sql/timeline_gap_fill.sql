WITH filled AS (
    SELECT topic, date_trunc('minute', ts) AS filled_at, count(*) AS n, avg(score) AS sentiment
    FROM {valid_scores}
    GROUP BY ALL
), grid AS (
    SELECT topic, unnest(generate_series(min(filled_at), max(filled_at), INTERVAL 1 MINUTE))
               AS minute_start
    FROM filled
    GROUP BY topic
)
SELECT grid.topic, minute_start, CASE WHEN minute_start = filled_at THEN n ELSE 0 END AS n,
       sentiment, date_diff('minute', filled_at, minute_start) AS stale_minutes
FROM grid ASOF JOIN filled ON grid.topic = filled.topic AND minute_start >= filled_at
