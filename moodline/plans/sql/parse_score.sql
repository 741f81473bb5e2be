SELECT topic, partition_no, msg_offset, score,
       CASE WHEN msg_value IS NULL THEN 'missing' WHEN score IS NULL THEN 'malformed'
            WHEN score < 0 OR score > 1 THEN 'out_of_range' ELSE 'ok' END AS outcome
FROM {score_records}
