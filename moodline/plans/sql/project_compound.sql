SELECT post_id, compound FROM {english_posts}
