-- Each sentence of the relation wholes(whole_id, text), with its scores.
WITH texts AS (
    SELECT struct_pack(whole_id, sentence_no) AS id, text, '' AS rule_off
    FROM (
        SELECT whole_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS sentence_no
        FROM (
            SELECT whole_id, string_split(
                regexp_replace(text, '([.!?])[\t-\r\x{85}\p{Z}]', '\1' || chr(10), 'g'), chr(10)
            ) AS parts
            FROM wholes
        )
    )
)
SELECT id.whole_id, text, n_tokens, compound, sentiment FROM {text_scores} JOIN texts USING (id)
