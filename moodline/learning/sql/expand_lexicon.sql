WITH used AS (
    SELECT *, count(*) FILTER (compound > 0) OVER () AS all_positive,
           count(*) FILTER (compound < 0) OVER () AS all_negative
    FROM {english_posts}
    WHERE repost_of IS NULL AND abs(compound) >= 0.05
), texts AS (
    SELECT post_id AS id, text, '' AS rule_off FROM used
)
SELECT token, count(*) FILTER (compound > 0) AS n_positive,
       count(*) FILTER (compound < 0) AS n_negative,
       ln((n_positive + 1) * (min(all_negative) + 2) / ((n_negative + 1) * (min(all_positive) + 2)))
           AS leaning
FROM (SELECT DISTINCT id, token FROM {token_values}) JOIN used ON id = post_id
WHERE regexp_full_match(token, '\pL+')
    AND token NOT IN (SELECT token FROM lexicon UNION SELECT token FROM rule_words)
GROUP BY token
HAVING count(*) >= 5
