-- Each English post that has a text, once, with its scores and hashtags.
SELECT DISTINCT ON (post_id) * FROM {scored_rows} WHERE lang = 'en' AND text IS NOT NULL
