SELECT ts, sentiment FROM {monitor_term_sentiment}
