SELECT term_id, utc_day, CASE WHEN compound > 0 THEN 'positive' ELSE 'negative' END AS side,
       row_number() OVER (
           PARTITION BY term_id, utc_day, side ORDER BY abs(compound) DESC, post_id
       )::INT AS place,
       post_id, compound, text
FROM {term_matches}
WHERE ts IS NOT NULL AND repost_of IS NULL AND compound <> 0
QUALIFY place <= 3
