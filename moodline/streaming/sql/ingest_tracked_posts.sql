SELECT line_id, 'tweet' AS topic, received_at AS ts, NULL::BLOB AS msg_key,
       encode(text) AS msg_value
FROM {tracked_statuses}
