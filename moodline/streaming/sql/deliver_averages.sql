SELECT partition_no, msg_offset, ts, text AS message
FROM {average_records}
WHERE topic = 'average' AND text IS NOT NULL
