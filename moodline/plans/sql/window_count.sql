SELECT topic, window_start, window_end, n FROM {window_mean_tumbling}
