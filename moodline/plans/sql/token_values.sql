-- Every token of the relation texts(id, text, rule_off), with its value after the rules.
WITH pieces AS (
    SELECT id, rule_off, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT *, regexp_split_to_array(text, '[\t-\r\x{85}\p{Z}]+') AS parts FROM texts)
), forms AS (
    SELECT *, CASE WHEN lower(piece) IN (SELECT token FROM lexicon) THEN piece
                   ELSE regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') END AS form
    FROM pieces
), tokens AS (
    SELECT id, rule_off, lower(form) AS token,
           row_number() OVER (PARTITION BY id ORDER BY piece_no)::INT AS token_no,
           regexp_matches(form, '\p{Lu}') AND NOT regexp_matches(form, '\p{Ll}') AS capitals
    FROM forms
    WHERE length(form) >= 2
), known AS (
    SELECT *,
           CASE WHEN rule_off = 'degree' THEN 0 WHEN kind = 'booster' THEN 0.293
                WHEN kind = 'dampener' THEN -0.293 ELSE 0 END::DOUBLE AS degree,
           CASE WHEN kind = 'negator' AND rule_off <> 'negation' THEN -0.74 ELSE 1 END AS flip
    FROM tokens LEFT JOIN lexicon USING (token) LEFT JOIN rule_words USING (token)
), placed AS (
    SELECT *,
           capitals AND NOT bool_and(capitals) OVER whole AND rule_off <> 'capitals' AS shouted,
           min(token_no) FILTER (token = 'but' AND rule_off <> 'contrast') OVER whole AS but_no,
           lag(degree, 1, 0) OVER back AS degree_1, lag(flip, 1, 1) OVER back AS flip_1,
           lag(degree, 2, 0) OVER back AS degree_2, lag(flip, 2, 1) OVER back AS flip_2,
           lag(degree, 3, 0) OVER back AS degree_3, lag(flip, 3, 1) OVER back AS flip_3
    FROM known
    WINDOW whole AS (PARTITION BY id), back AS (PARTITION BY id ORDER BY token_no)
), stepped AS (
    SELECT *,
           valence + sign(valence) * 0.733 * shouted::INT AS v0,
           (v0 + sign(v0) * degree_1) * flip_1 AS v1,
           (v1 + sign(v1) * degree_2 * 0.95) * flip_2 AS v2,
           (v2 + sign(v2) * degree_3 * 0.9) * flip_3 AS v3
    FROM placed
)
SELECT id, token_no, token, valence,
       (flip_1 < 0)::INT + (flip_2 < 0)::INT + (flip_3 < 0)::INT AS n_negators,
       v3 * CASE WHEN token_no < but_no THEN 0.5 WHEN token_no > but_no THEN 1.5 ELSE 1 END
           AS adjusted
FROM stepped
