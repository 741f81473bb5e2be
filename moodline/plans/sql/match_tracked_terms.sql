SELECT term_id, post_id, ts, sentiment FROM {term_matches}
