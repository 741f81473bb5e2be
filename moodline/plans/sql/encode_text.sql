SELECT post_id, encode(text) AS msg_value FROM posts
