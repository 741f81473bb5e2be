WITH compared AS (
    SELECT h.term_id, h.hour_start, n, avg_sentiment, count(sentiment) AS base_n,
           avg(sentiment) AS base_sentiment, stddev_samp(sentiment) AS deviation,
           min(sentiment) < max(sentiment) AS varies
    FROM {term_series} h
    LEFT JOIN {match_tracked_terms} m
        ON m.term_id = h.term_id AND ts >= hour_start - INTERVAL 24 HOURS AND ts < hour_start
    GROUP BY ALL
)
SELECT term_id, hour_start, n, avg_sentiment, base_n, base_sentiment,
       CASE WHEN n >= 3 AND base_n >= 10 AND varies
            THEN (avg_sentiment - base_sentiment) * sqrt(n) / deviation END AS z,
       CASE WHEN z >= 3 THEN 'up' WHEN z <= -3 THEN 'down' ELSE 'none' END AS annotation
FROM compared
