SELECT * EXCLUDE (topic) FROM {window_mean_tumbling} WHERE topic = 'sentiment'
