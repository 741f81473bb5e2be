-- Each English post once per hashtag that it carries.
SELECT post_id, ts, author_id, sentiment, unnest(tags) AS tag FROM {english_posts}
