SELECT line_id, text FROM {source_posts}
