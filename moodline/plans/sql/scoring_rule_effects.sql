WITH used AS {english_posts},
texts AS (
    SELECT struct_pack(post_id, rule_off, usual := compound) AS id, text, rule_off
    FROM (
        SELECT *, unnest(['capitals', 'degree', 'negation', 'contrast', 'punctuation']) AS rule_off
        FROM used
    )
)
SELECT id.rule_off AS rule_name, count(*) AS n,
       count(*) FILTER (compound <> id.usual) AS n_changed,
       count(*) FILTER (compound * id.usual < 0) AS n_flipped,
       avg(abs(compound - id.usual)) AS mean_abs_change, avg(sentiment) AS avg_sentiment
FROM {text_scores}
GROUP BY ALL
