-- The scores of texts(id, text, rule_off), given the relation valued of their token values.
WITH sums AS (
    SELECT id, count(*) AS n_tokens, count(valence) AS n_hits, sum(adjusted) AS total,
           sum(adjusted + 1) FILTER (adjusted > 0) AS up,
           sum(1 - adjusted) FILTER (adjusted < 0) AS down,
           count(*) FILTER (coalesce(adjusted, 0) = 0) AS n_neutral
    FROM valued
    GROUP BY id
), marked AS (
    SELECT id, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_hits, 0) AS n_hits, n_neutral,
           coalesce(up, 0) AS up, coalesce(down, 0) AS down,
           CASE WHEN text IS NOT NULL THEN coalesce(total, 0) END AS s,
           len(regexp_extract_all(text, '!')) AS exclamations,
           len(regexp_extract_all(text, '\?')) AS questions,
           CASE WHEN abs(s) <= 1e-9 OR rule_off = 'punctuation' THEN 0
                ELSE least(exclamations, 4) * 0.292
                     + CASE WHEN questions > 3 THEN 0.96
                            WHEN questions > 1 THEN questions * 0.18 ELSE 0 END
           END::DOUBLE AS gain,
           s + sign(s) * gain AS strength
    FROM texts LEFT JOIN sums USING (id)
)
SELECT id, n_tokens, n_hits, n_neutral, up, down, gain,
       round(strength / sqrt(strength * strength + 15), 4) AS compound,
       (compound + 1) / 2 AS sentiment
FROM marked
