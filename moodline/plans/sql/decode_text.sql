SELECT topic, partition_no, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'missing' WHEN text IS NULL THEN 'ill_formed' ELSE 'ok' END
           AS outcome,
       text, length(text)::INT AS n_chars, octet_length(msg_value)::INT AS n_bytes
FROM {text_records}
