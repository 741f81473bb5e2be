WITH consumed AS {source_text},
texts AS (SELECT DISTINCT sha256(text) AS id, text, '' AS rule_off FROM consumed)
SELECT partition_no AS source_partition, msg_offset AS source_offset, ts, 'sentiment' AS topic,
       NULL::BLOB AS msg_key, sentiment
FROM consumed JOIN {text_scores} ON id = sha256(text)
