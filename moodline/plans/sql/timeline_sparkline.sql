WITH placed AS (
    SELECT *, epoch_us(ts)::HUGEINT - min(epoch_us(ts)) OVER whole AS since_start,
           max(epoch_us(ts)) OVER whole - min(epoch_us(ts)) OVER whole + 1 AS span
    FROM (SELECT DISTINCT * FROM {valid_means})
    WINDOW whole AS (PARTITION BY topic)
)
SELECT topic, (400 * since_start // span)::INT AS pixel, count(*) AS n,
       first(score ORDER BY ts, partition_no, msg_offset) AS first_mean,
       last(score ORDER BY ts, partition_no, msg_offset) AS last_mean,
       min(score) AS low, max(score) AS high
FROM placed
GROUP BY ALL
