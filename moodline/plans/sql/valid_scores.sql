-- The records that hold a score, redeliveries included.
SELECT topic, partition_no, msg_offset, ts, score FROM {score_records} WHERE score IS NOT NULL
