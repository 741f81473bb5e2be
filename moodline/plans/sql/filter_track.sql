SELECT * FROM {filter_language}
WHERE regexp_matches(lower(text), '(^|[^\pL\p{Nd}_])happy($|[^\pL\p{Nd}_])')
