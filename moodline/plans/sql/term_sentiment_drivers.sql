SELECT term_id, side,
       row_number() OVER (PARTITION BY term_id, side ORDER BY n_hits DESC, token)::INT AS place,
       token, n_hits, total_valence
FROM (
    SELECT term_id, CASE WHEN adjusted > 0 THEN 'up' ELSE 'down' END AS side, token,
           count(*) AS n_hits, sum(adjusted) AS total_valence
    FROM {match_tracked_terms} JOIN {explain_scores} USING (post_id)
    WHERE adjusted <> 0
    GROUP BY ALL
)
QUALIFY place <= 10
