-- The records that hold a mean, redeliveries included.
SELECT topic, partition_no, msg_offset, ts, score FROM {average_records} WHERE score IS NOT NULL
