SELECT ts, score AS sentiment FROM {valid_means} WHERE topic = 'average'
