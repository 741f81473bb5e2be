WITH used AS (
    SELECT *, struct_pack(term_id, post_id, needle) AS id
    FROM {term_matches}
    WHERE ts IS NOT NULL AND needle IN (SELECT token FROM lexicon)
), texts AS (
    SELECT id, text, '' AS rule_off FROM used
), masked AS (
    WITH valued AS (SELECT * FROM {token_values} WHERE token <> id.needle)
    SELECT * FROM {summed_values}
)
SELECT term_id, hour_start, count(*) AS n, avg(used.sentiment) AS avg_sentiment,
       avg(masked.sentiment) AS masked_sentiment,
       count(*) FILTER (usual.n_hits > 0 AND masked.n_hits = 0) AS n_only_term
FROM used JOIN masked USING (id) JOIN {text_scores} AS usual USING (id)
GROUP BY ALL
