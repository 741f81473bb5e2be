SELECT topic, partition_no, msg_offset, ts, score AS sentiment,
       list_reduce(so_far, lambda smoothed, x: 0.1 * x + 0.9 * smoothed) AS smoothed
FROM (
    SELECT *, list(score) OVER (PARTITION BY topic ORDER BY ts, partition_no, msg_offset) AS so_far
    FROM (SELECT DISTINCT * FROM {valid_means})
)
