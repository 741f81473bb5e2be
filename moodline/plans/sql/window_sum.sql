SELECT topic, window_start, window_end, total FROM {window_mean_tumbling}
