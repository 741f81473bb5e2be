SELECT topic, partition_no, msg_offset, ts, text
FROM {text_records}
WHERE topic = 'tweet' AND text IS NOT NULL
