WITH texts AS {post_texts},
winning AS (
    SELECT token, valence FROM lexicon_edits
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY edited_at DESC, edit_id DESC) = 1
), edited AS (
    SELECT token, valence FROM lexicon WHERE token NOT IN (SELECT token FROM winning)
    UNION ALL
    SELECT * FROM winning WHERE valence IS NOT NULL
), after AS (
    WITH lexicon AS (SELECT * FROM edited) SELECT * FROM {text_scores}
)
SELECT id AS post_id, before.compound AS old_compound, after.compound AS new_compound,
       after.sentiment AS new_sentiment
FROM {text_scores} AS before JOIN after USING (id)
WHERE before.compound <> after.compound
