-- The relation log of records, with each value as text and as a finite decimal number.
SELECT topic, partition_no, msg_offset, make_timestamp(epoch_us(ts)) AS ts, msg_value, text,
       CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS score
FROM (
    SELECT *, try(decode(msg_value)) AS text,
           regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare
    FROM log
)
