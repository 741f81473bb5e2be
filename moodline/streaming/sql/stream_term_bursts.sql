WITH breaks AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY term_id ORDER BY ts) + INTERVAL 30 SECONDS AS starts
    FROM {match_tracked_terms}
    WHERE ts IS NOT NULL
)
SELECT term_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
       avg(sentiment) AS avg_sentiment
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY term_id ORDER BY ts) AS burst FROM breaks
)
GROUP BY term_id, burst
HAVING n >= 3
