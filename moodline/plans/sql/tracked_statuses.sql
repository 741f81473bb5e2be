-- The feed's English statuses about the default term.
SELECT * FROM {source_posts}
WHERE lang = 'en' AND regexp_matches(lower(text), '(^|[^\pL\p{Nd}_])happy($|[^\pL\p{Nd}_])')
