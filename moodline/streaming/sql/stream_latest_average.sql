SELECT topic, max(ts) AS last_ts,
       last(score ORDER BY ts, partition_no, msg_offset) AS last_sentiment,
       count(*) AS n, avg(score) AS running_sentiment
FROM {valid_means}
GROUP BY topic
