SELECT post_id, 'tweet' AS topic, received_at AS ts, NULL::BLOB AS msg_key,
       encode(text) AS msg_value
FROM {post_rows}
WHERE post_id IN (SELECT post_id FROM {filter_track})
