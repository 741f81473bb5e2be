WITH RECURSIVE once AS MATERIALIZED (
    SELECT DISTINCT post_id, reply_to, CASE WHEN lang = 'en' THEN sentiment END AS tone
    FROM {scored_rows}
), thread AS (
    SELECT post_id AS root_id, tone AS root_sentiment, post_id, tone, 0 AS steps
    FROM once
    WHERE reply_to IS NULL OR reply_to NOT IN (SELECT post_id FROM once)
    UNION ALL
    SELECT root_id, root_sentiment, once.post_id, once.tone, steps + 1
    FROM thread JOIN once ON reply_to = thread.post_id
)
SELECT root_id, count(*) AS n_replies, max(steps) AS depth, root_sentiment,
       avg(tone) AS reply_sentiment
FROM thread
WHERE steps > 0
GROUP BY ALL
