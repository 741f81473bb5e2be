WITH records AS (
    SELECT log_name, topic, partition_no, msg_offset, ts, count(*) AS copies
    FROM (
        SELECT 'text_messages' AS log_name, * FROM text_messages
        UNION ALL BY NAME SELECT 'score_messages' AS log_name, * FROM score_messages
        UNION ALL BY NAME SELECT 'average_messages' AS log_name, * FROM average_messages
    )
    GROUP BY ALL
), steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER w - 1 AS skipped, ts < lag(ts) OVER w AS backward
    FROM records
    WINDOW w AS (PARTITION BY log_name, topic, partition_no ORDER BY msg_offset)
)
SELECT log_name, topic, partition_no, count(*) AS n_records,
       sum(copies - 1)::BIGINT AS n_redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS n_missing, count(*) FILTER (skipped > 0) AS n_gaps,
       count(*) FILTER (backward) AS n_backward
FROM steps
GROUP BY ALL
