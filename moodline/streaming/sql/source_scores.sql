SELECT topic, partition_no, msg_offset, ts, score
FROM {score_records}
WHERE starts_with(topic, 'sentiment')
QUALIFY msg_offset >= min(msg_offset) FILTER (ts >= TIMESTAMP '2024-02-29')
    OVER (PARTITION BY topic, partition_no)
