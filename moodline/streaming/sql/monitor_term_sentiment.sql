WITH texts AS (SELECT line_id AS id, text, '' AS rule_off, received_at FROM {tracked_statuses})
SELECT time_bucket(INTERVAL 2 SECONDS, received_at) + INTERVAL 2 SECONDS AS ts, count(*) AS n,
       avg(sentiment) AS sentiment
FROM texts JOIN {text_scores} USING (id)
GROUP BY ALL
