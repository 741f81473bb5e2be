SELECT * FROM {monitor_term_sentiment}
