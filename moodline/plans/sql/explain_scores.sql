WITH texts AS {post_texts}
SELECT id AS post_id, token_no, token, valence, n_negators, adjusted
FROM {token_values}
WHERE valence IS NOT NULL
