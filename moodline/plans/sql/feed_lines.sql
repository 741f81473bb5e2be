-- Every line of the feed, with its JSON object if it is one, and its kind.
SELECT line_id, make_timestamp(epoch_us(received_at)) AS received_at,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS line,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[[:space:]]*') THEN 'blank'
            WHEN line IS NULL THEN 'broken'
            WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT')
                 AND json_type(line, '$.text') = 'VARCHAR' THEN 'status'
            WHEN json_type(line, '$.delete') = 'OBJECT' THEN 'delete'
            WHEN json_type(line, '$.limit') = 'OBJECT' THEN 'limit'
            ELSE 'other' END AS kind
FROM status_lines
