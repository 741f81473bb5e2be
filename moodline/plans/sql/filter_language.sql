SELECT post_id, ts, text FROM {post_rows} WHERE lang = 'en'
