WITH texts AS {post_texts},
weights AS (
    SELECT id, compound, coalesce(n_neutral, 0) AS u,
           up + CASE WHEN up - down > 1e-9 THEN gain ELSE 0 END AS p,
           down + CASE WHEN down - up > 1e-9 THEN gain ELSE 0 END AS n,
           CASE WHEN n_tokens > 0 THEN p + n + u WHEN compound IS NOT NULL THEN 1 END AS whole
    FROM {text_scores}
)
SELECT id AS post_id, n / whole AS neg, u / whole AS neu, p / whole AS pos, compound FROM weights
