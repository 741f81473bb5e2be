SELECT * RENAME (score AS sentiment) FROM {valid_means} WHERE starts_with(topic, 'average')
