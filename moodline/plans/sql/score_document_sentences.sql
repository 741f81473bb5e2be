WITH wholes AS (SELECT doc_id AS whole_id, text FROM documents WHERE lang = 'en'),
sentences AS (SELECT * FROM {sentence_scores} WHERE n_tokens > 0),
texts AS (SELECT whole_id AS id, text, '' AS rule_off FROM wholes)
SELECT id AS doc_id, count(whole_id)::INT AS n_sentences,
       (count(*) FILTER (s.compound <> 0))::INT AS n_polar, avg(s.sentiment) AS avg_sentiment,
       min(s.sentiment) AS low, max(s.sentiment) AS high, w.sentiment AS whole_sentiment
FROM {text_scores} w LEFT JOIN sentences s ON whole_id = id
GROUP BY ALL
