WITH texts AS {post_texts}
SELECT id AS post_id, compound, sentiment FROM {text_scores}
