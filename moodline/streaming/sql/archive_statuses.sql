WITH latest AS (
    SELECT * FROM {source_posts}
    WHERE post_id NOT IN (
        SELECT (line ->> '$.delete.status.id')::BIGINT
        FROM {feed_lines}
        WHERE json_type(line, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
    )
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, line_id DESC) = 1
), texts AS (
    SELECT post_id AS id, text, '' AS rule_off FROM latest WHERE lang = 'en'
)
SELECT post_id, line_id, ts, lang, followers, sentiment
FROM latest LEFT JOIN {text_scores} ON id = post_id
