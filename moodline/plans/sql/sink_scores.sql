SELECT post_id, 'sentiment' AS topic, ts, NULL::BLOB AS msg_key, sentiment FROM {tracked_rows}
