SELECT * EXCLUDE (n) FROM {sink_averages}
