WITH texts AS (
    SELECT line_id AS id, text, '' AS rule_off,
           coalesce(ts, make_timestamp(epoch_us(
               try_strptime(line ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y')
           ))) AS posted_at
    FROM {tracked_statuses} JOIN {feed_lines} USING (line_id)
)
SELECT time_bucket(INTERVAL 2 SECONDS, posted_at) + INTERVAL 2 SECONDS AS ts, count(*) AS n,
       avg(sentiment) AS sentiment
FROM texts JOIN {text_scores} USING (id)
WHERE posted_at IS NOT NULL
GROUP BY ALL
